"""Test input parsing and validation. All statuses, including the malformed ones, are synthetic."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from lexiloom.plans.keywords import word_tf_idf
from lexiloom.runtime.scratch import materialize, get_checkpoint_dir
from lexiloom.sources.books import validate_files, read_text_files, split_lines
from lexiloom.sources.inputs import SCHEMAS, InputError, validate_inputs, read_input
from lexiloom.sources.lexicons import (
    load_default_stop_words,
    deduplicate_lexicon_entries,
    parse_lexicon_lines,
    read_lexicon_file,
)
from lexiloom.sources.quarantine import rejected
from lexiloom.sources.statuses import parse_statuses
from tests.building import make_arrow_table, at, make_df, collect_sorted_rows


def status(**fields):
    return json.dumps(
        {"id_str": "1", "created_at": "Mon Feb 10 12:00:00 +0000 2020", **fields}
    )


def parse_payloads(spark, payloads):
    feed_rows = [
        (delivery_id, at("2020-02-11"), payload)
        for delivery_id, payload in enumerate(payloads)
    ]
    return (
        parse_statuses(make_df(spark, SCHEMAS["status_feed"], feed_rows))
        .orderBy("delivery_id")
        .collect()
    )


def test_invalid_deliveries_keep_payload_and_get_rejection_reason(spark):
    expected_reasons = {
        None: "empty payload",
        status(text="cut off")[:-4]: "not a complete JSON object",
        status() + "}": "not a complete JSON object",
        status() + "," + status(): "not a complete JSON object",
        f"[{status()}]": "not a complete JSON object",
        '{"errors": [{"message": "busy"}]}': "missing id_str",
        status(id_str="1e5"): "id_str is not all digits",
        status(created_at=None): "missing created_at",
        status(
            created_at="Sun Feb 30 10:00:00 +0000 2020"
        ): "created_at is not a real time",
        status(
            created_at="Mon Feb 10 24:00:00 +0000 2020"
        ): "created_at is not a real time",
    }
    assert {
        row.payload: row.reason for row in parse_payloads(spark, expected_reasons)
    } == expected_reasons


def test_mutated_payload_is_accepted_only_if_strict_json(spark):
    valid_payload = status(
        text='a "b"',
        user={"screen_name": "ann", "ids": [1, None]},
        retweet_count=10,
        truncated=False,
    )
    start = valid_payload.index(', "text"')
    payloads = [
        valid_payload[:offset] + insertion + valid_payload[offset + num_removed :]
        for offset in range(start, len(valid_payload) + 1)
        for insertion in ["", *"\"'\\{}[],:0x\n\t"]
        for num_removed in (0, 1)
    ]

    def is_json(payload):
        try:
            return bool(json.loads(payload))
        except ValueError:
            return False

    valid_flags = [row.reason is None for row in parse_payloads(spark, payloads)]
    assert [
        payload
        for payload, is_valid in zip(payloads, valid_flags)
        if is_valid != is_json(payload)
    ] == []


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped_fields = {
        "retweet_count": "100+",
        "user": "ann",
        "coordinates": {"coordinates": ["x", {}]},
        "truncated": {"a": []},
    }
    payloads = [
        status(**{name: value}, text="kept", favorite_count=3)
        for name, value in mistyped_fields.items()
    ]
    for row in parse_payloads(spark, payloads):
        assert (row.reason, row.text, row.favorite_count) == (None, "kept", 3)
        assert (row.retweet_count, row.screen_name, row.longitude, row.truncated) == (
            None,
        ) * 4


def test_split_lines_handles_lf_crlf_and_cr(spark):
    contents = [
        newline.join(["a", "", "a\u2028b", *trailing])
        for newline in ("\n", "\r\n", "\r")
        for trailing in ([], [""])
    ]
    files_df = make_df(
        spark,
        "book string, file_id int, content string",
        [("A", *file) for file in enumerate(contents)],
    )
    assert collect_sorted_rows(
        split_lines(files_df).groupBy("linenumber", "text").count()
    ) == [
        (1, "a", 6),
        (2, "", 6),
        (3, "a\u2028b", 6),
    ]


def test_reads_and_validates_text_file_directory(spark, tmp_path):
    (tmp_path / "Tea + Toast 100%.txt").write_text("\ufeffone\ntwo\n", encoding="utf-8")
    (tmp_path / "Blank.txt").write_text("\ufeff", encoding="utf-8")
    validated_df = validate_files(read_text_files(spark, str(tmp_path))).select(
        "book", "content", "reason"
    )
    assert collect_sorted_rows(validated_df) == [
        ("Blank", "", "empty content"),
        ("Tea + Toast 100%", "one\ntwo\n", None),
    ]


def test_parses_and_deduplicates_lexicon_file(spark, tmp_path):
    (tmp_path / "scores.csv").write_bytes(
        b"word,value\r\n Good , 2\r\n\r\nbad,-3,checked\r\ngood,3\r\n"
    )
    parsed_df = parse_lexicon_lines(
        read_lexicon_file(spark, str(tmp_path / "scores.csv"), "afinn")
    )
    assert collect_sorted_rows(deduplicate_lexicon_entries(parsed_df)) == [
        ("afinn", "good", None, 3)
    ]
    assert collect_sorted_rows(rejected(parsed_df, ["line_no"])) == [
        (1, "score is not a whole number from -5 to 5"),
        (3, "empty line"),
        (4, "not two fields"),
    ]


def test_loads_default_stop_words(spark):
    assert ("the", "spark") in collect_sorted_rows(load_default_stop_words(spark))


@pytest.mark.parametrize("tail", [",{}] junk }", "] {}", ',{"end":true}]}'])
def test_payload_cannot_escape_validation_wrapper_array(spark, tail):
    # The trailing garbage is synthetic.
    feed_df = make_df(
        spark, SCHEMAS["status_feed"], [(1, at("2020-02-11"), status() + tail)]
    )
    assert parse_statuses(feed_df).first().reason == "not a complete JSON object"


def test_invalid_coordinate_does_not_affect_other_coordinates(spark):
    payloads = [
        status(coordinates={"coordinates": values})
        for values in ([1.5, 2.5, "x"], [{}, -2])
    ]
    feed_df = make_df(
        spark,
        SCHEMAS["status_feed"],
        [(1, at("2020-02-11"), payload) for payload in payloads],
    )
    assert collect_sorted_rows(
        parse_statuses(feed_df).select("longitude", "latitude")
    ) == [(None, -2.0), (1.5, 2.5)]


def test_missing_column_fails_only_jobs_that_read_it(spark, tmp_path):
    lines = make_arrow_table(
        "book string, line_pos bigint, body string", [("A", 1, "some words")]
    )
    pq.write_table(lines, tmp_path / "book_lines.parquet")
    with pytest.raises(InputError, match="has no column text"):
        word_tf_idf(spark, tmp_path)
    assert collect_sorted_rows(read_input(spark, tmp_path, "book_lines", "book")) == [
        ("A",)
    ]


def test_validate_inputs_reports_all_errors(spark, tmp_path):
    pq.write_table(
        make_arrow_table("book string, line_pos double", []),
        tmp_path / "book_lines.parquet",
    )
    error_pattern = "line_pos: expected bigint, found double.*text: expected string, found no such column.*afinn: nothing"
    with pytest.raises(InputError, match=error_pattern):
        validate_inputs(spark, str(tmp_path), "book_lines", "afinn")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
