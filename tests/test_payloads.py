"""Tests for profiling raw payloads. All payloads built here, including the malformed ones, are synthetic."""

import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lexiloom.plans.loading import status_field_drift, status_field_profile
from lexiloom.sources.tables import read_table
from tests.building import write_inputs, at, collect_sorted_rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json_values(value, path="$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    if isinstance(value, dict):
        yield from (
            entry
            for name, member in value.items()
            for entry in walk_json_values(member, f"{path}.{name}")
        )
    elif isinstance(value, list):
        yield from (
            entry
            for element in value
            for entry in walk_json_values(element, f"{path}[]")
        )


def assert_matches_reference_profile(profile, data_dir):
    occurrences_by_key = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/status_feed.parquet").to_pylist():
        try:
            typed_paths = list(
                walk_json_values(json.loads(row["payload"] or "", parse_constant=int))
            )
        except ValueError:
            typed_paths = [("$", "invalid")]
        for key in typed_paths:
            occurrences_by_key[key].append((row["pulled_at"], row["delivery_id"]))
    expected = [
        (
            *key,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in occurrences_by_key.items()
    ]
    assert sorted(
        tuple(row.values()) for row in profile.toArrow().to_pylist()
    ) == sorted(expected)


def test_sample_feed_profile_matches_reference(spark, data_dir):
    assert_matches_reference_profile(status_field_profile(spark, data_dir), data_dir)


def test_profiles_edge_case_payloads_and_preserves_unknown_fields(spark, tmp_path):
    payloads = [
        '{"a":{"gone":1},"a":[1,2.5,1e999,"1",null,true,[],{}]}',
        '{"a.b":1,"a":{"b":2},"":{"":0},"A":0}',
    ]
    payloads += [
        '{"\\u0041\\n":"{\\"not\\":1}"}',
        ' {"poll" : {"votes": 7}}\r\n',
        "null",
        '"text"',
        "-0",
        "false",
    ]
    payloads += ['{"deep":[' * 12 + "1" * 50 + "]}" * 12]
    payloads += [
        None,
        "",
        " ",
        "{} {}",
        "1,2",
        '1,"x"]',
        "[1,]",
        "NaN",
        "{'a':1}",
        '"a\tb"',
        "01",
        '{"a":1',
        "[[1]",
    ]
    feed = [
        (delivery_id, at(f"2020-02-{1 + delivery_id % 9:02}"), payload)
        for delivery_id, payload in enumerate(payloads)
    ]
    data_dir = write_inputs(tmp_path, status_feed=feed)
    assert_matches_reference_profile(
        status_field_profile(spark, data_dir, tmp_path), data_dir
    )
    votes_df = read_table(spark, tmp_path / "raw_statuses").select(
        F.variant_get("status", "$.poll.votes", "int")
    )
    assert collect_sorted_rows(votes_df.toDF("votes").dropna()) == [(7,)]


def test_schema_drift_reports_change_dates_and_ignores_stable_fields(spark, tmp_path):
    rng = random.Random(0)

    def make_payload(day):
        rates = {
            "steady": 0.5,
            "rare": 0.005,
            "new": 0.4 * (day >= 9),
            "gone": day < 4,
            "up": 0.1 + 0.8 * (day >= 12),
        }
        fields = {name: True for name, rate in rates.items() if rng.random() < rate}
        return json.dumps({"count": 1 if day < 6 else "1", **fields})

    days = [day for day in range(1, 15) if day != 6 for _ in range(60)]
    feed = [
        (delivery_id, at(f"2020-02-{day:02}T23:30"), make_payload(day))
        for delivery_id, day in enumerate(days)
    ]
    report = status_field_drift(
        spark, write_inputs(tmp_path, status_feed=feed)
    ).collect()
    assert {row.path for row in report if not row.drifted} == {
        "$",
        "$.steady",
        "$.rare",
    }
    drifted_fields = {
        row[:2]: (row.changed_on.day, row.share_after > row.share_before)
        for row in report
        if row.drifted
    }
    assert drifted_fields == {
        ("$.count", "number"): (7, False),
        ("$.count", "string"): (7, True),
        ("$.gone", "boolean"): (4, False),
        ("$.new", "boolean"): (9, True),
        ("$.up", "boolean"): (12, True),
    }
