import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexiloom.runtime.filesystem import Location
from lexiloom.sources.formats import FORMATS
from lexiloom.sources.tables import KeyedTable, Table, read_table
from tests.building import make_arrow_table, at, make_df, collect_sorted_rows

VERSIONS_SCHEMA = "key string, version int, note string"


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.mark.parametrize("file_format", FORMATS)
def test_arbitrary_text_round_trips_in_every_format(spark, location, file_format):
    # Generate synthetic strings from characters that CSV and JSON writers often mishandle.
    rng = random.Random(1)
    fragments = [
        "\n",
        "\r",
        "\r\n",
        "\t",
        '"',
        '""',
        ",",
        "\\",
        " ",
        "#",
        "a",
        "🌱",
        "\0",
        "\ufeff",
        "\u2028",
        "'",
    ]
    texts = [None, "", "null", "\\N", "007", *fragments, "x" * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(3000)]
    timestamps = [None, at("2020-02-10T12:00:00.000001"), at("1969-12-31T23:59:59")]
    arrow_table = make_arrow_table(
        "first string, topic string, id int, created timestamp, last string",
        [
            (text, "2020", i, timestamps[i % 3], texts[-i])
            for i, text in enumerate(texts)
        ],
    )
    stored_df = Table(location, ["topic"], file_format).replace(
        spark.createDataFrame(arrow_table)
    )
    assert stored_df.toArrow().sort_by("id").to_pylist() == arrow_table.to_pylist()


def test_failed_write_leaves_table_unchanged(spark, location):
    table = Table(location)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.replace(
            spark.range(9).withColumn(
                "id", F.raise_error("stopped on purpose").cast("bigint")
            )
        )
    assert table.read().count() == 3
    assert table.replace(table.read().filter("id > 0")).count() == 2
    assert table.superseded()[0].endswith("v00000001")
    assert spark.read.parquet(table.current_folder()).count() == 2


def test_table_does_not_exist_without_manifest(spark, location):
    spark.range(3).write.parquet((location / "v00000001").uri)
    assert not Table(location).exists()
    with pytest.raises(FileNotFoundError):
        Table(location).read()
    assert Table(location).replace(spark.range(1)).count() == 1


def test_upsert_does_not_scan_old_versions(spark, location, tmp_path, monkeypatch):
    def count_exists_calls():
        calls, original_exists = [], Location.exists
        with monkeypatch.context() as patch:
            patch.setattr(
                Location, "names", lambda _: pytest.fail("listed the table's folder")
            )
            patch.setattr(
                Location,
                "exists",
                lambda path: calls.append(path) or original_exists(path),
            )
            KeyedTable(location, ["id"], ["id"]).upsert(df)
        return len(calls)

    df = spark.range(1).withColumn("note", F.lit("x"))
    Table(location).replace(df)
    baseline_calls = count_exists_calls()
    for version in range(3, 200):
        (tmp_path / "table" / f"v{version:08d}").mkdir()
    Table(location).replace(df)
    assert count_exists_calls() == baseline_calls


@pytest.mark.parametrize("hint", ["", "v000", "v00000001", "v00000099"])
def test_read_tolerates_corrupt_or_stale_version_hint(spark, location, hint):
    for size in (1, 2):
        Table(location).replace(spark.range(size))
    (location / "_latest").rewrite_text(hint)
    assert Table(location).read().count() == 2


def test_ensure_rebuilds_only_when_inputs_change(spark, location):
    table = Table(location)
    sizes = [
        table.ensure(lambda: spark.range(size), fingerprint).count()
        for size, fingerprint in enumerate("aab")
    ]
    assert sizes == [0, 0, 2]


@pytest.mark.parametrize(
    "filler", [0, 20_000], ids=["merged into the snapshot", "merged with each other"]
)
def test_keeps_latest_version_across_out_of_order_upserts_and_compaction(
    spark, location, filler
):
    table = KeyedTable(location, ["key"], ["version"], max_changes=2)
    table.upsert(
        make_df(
            spark,
            VERSIONS_SCHEMA,
            [("a", 5, "first"), *((f"filler{n}", 0, None) for n in range(filler))],
        )
    )
    first_snapshot = table.current_folder()
    batches = [
        [("a", 4, "late"), (None, 1, "x")],
        [("b", 1, "x"), ("b", 2, None)],
        [(None, 2, "y")],
        [("b", 1, "x")],
    ]
    for batch in batches:
        table.upsert(make_df(spark, VERSIONS_SCHEMA, batch))
    stored_df = read_table(spark, location.uri)
    assert collect_sorted_rows(stored_df.filter("version > 0")) == [
        (None, 2, "y"),
        ("a", 5, "first"),
        ("b", 2, None),
    ]
    assert stored_df.count() == 3 + filler
    assert (table.current_folder() == first_snapshot) == bool(filler)
