"""Jobs that ingest raw deliveries, text files and lexicons, and export posts.

Posts, lines and lexicons are written under the table names that the analysis jobs read.
"""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.operators.change_points import detect_change_points
from lexiloom.operators.joins import union_tagged
from lexiloom.operators.topics import unique_posts
from lexiloom.plans.common import PostScope, read_feed, read_topic_posts
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.archive import PostArchive, admit_deliveries, rejected_deliveries
from lexiloom.sources.books import validate_files, get_latest_editions, split_lines
from lexiloom.sources.formats import FORMATS, export_files
from lexiloom.sources.inputs import fingerprint_inputs, read_input
from lexiloom.sources.lexicons import (
    LEXICON_KINDS,
    deduplicate_lexicon_entries,
    parse_lexicon_lines,
)
from lexiloom.sources.payloads import (
    profile_fields,
    store_daily_field_counts,
    store_payloads,
)
from lexiloom.sources.quarantine import rejected
from lexiloom.sources.tables import Table

# Optional columns, stored in the archive only if the seed posts have them.
_POST_DETAILS = "favorited retweeted truncated reply_to_sn reply_to_uid status_source longitude latitude".split()


def flatten_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw statuses and write one flattened row per valid delivery. Redeliveries are not deduplicated.

    Writes ``flat_posts``, and ``flat_posts_rejected`` with the payload and rejection reason of each invalid delivery.
    A rerun overwrites both, so a corrected delivery is removed from quarantine.
    """
    output = resolve_output_location(spark, output_dir)
    with admit_deliveries(
        read_feed(spark, data_dir), Table(output / "flat_posts_rejected").replace
    ) as deliveries:
        return Table(output / "flat_posts").replace(deliveries)


def status_field_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every field of the raw statuses, including unknown fields: types, counts and first/last seen times.

    The payload root has path '$', and type 'invalid' if it is not a single JSON value. Nested fields have paths such
    as '$.errors[].message'. Writes ``raw_statuses``, from which any field can be read without reparsing.
    """
    raw_location = resolve_output_location(spark, output_dir) / "raw_statuses"
    return profile_fields(store_payloads(read_feed(spark, data_dir), raw_location))


def status_field_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_evidence: float = 30.0,
) -> DataFrame:
    """Detect schema drift: the day each raw status field appeared, disappeared, or changed in type or frequency.

    For each ``path`` and ``type`` in ``status_field_profile``, ``changed_on`` is the change point: the UTC pull date
    that best splits its share of deliveries into ``share_before`` and ``share_after``. ``drifted`` is true if
    ``evidence``, a G statistic, is at least ``min_evidence``. The threshold is high because every day is tested. A
    single-day feed returns no rows. Writes ``raw_statuses``, and the underlying counts as ``daily_fields``.
    """
    output = resolve_output_location(spark, output_dir)
    statuses = store_payloads(read_feed(spark, data_dir), output / "raw_statuses")
    counts = store_daily_field_counts(
        statuses, output / "daily_fields"
    ).withColumnRenamed("deliveries", "holders")
    totals = (
        counts.filter(F.col("path") == "$")
        .groupBy("day")
        .agg(F.sum("holders").alias("units"))
    )
    return detect_change_points(counts, totals, ["path", "type"]).withColumn(
        "drifted", F.col("evidence") >= min_evidence
    )


def upsert_post_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new batch of deliveries into the post archive, keeping the latest version of each post.

    Writes ``posts``, which the first run seeds from the input of the same name, and ``rejected_deliveries``.
    ``action`` indicates whether a row was kept, inserted or updated. The merge is idempotent.
    """
    output = resolve_output_location(spark, output_dir)
    archive = PostArchive(output / "posts")
    if not archive.exists():
        archive.seed(
            unique_posts(read_input(spark, data_dir, "posts", optional=_POST_DETAILS))
        )
    with admit_deliveries(
        read_feed(spark, data_dir), rejected_deliveries(output).upsert
    ) as deliveries:
        archive.merge(deliveries)
    return archive.read().select(
        "id",
        "created",
        "text",
        "screen_name",
        "retweet_count",
        "favorite_count",
        "pulled_at",
        "action",
    )


def export_topic_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    formats: Sequence[str] = FORMATS,
    **scope: Unpack[PostScope],
) -> DataFrame:
    """Export each hashtag's posts as Parquet, CSV and JSON, and return the rows read back from the files.

    Writes ``export/<format>``, a plain directory partitioned by topic that any tool can read. A rerun overwrites it.
    """
    export_location = resolve_output_location(spark, output_dir) / "export"
    posts = read_topic_posts(spark, data_dir, "screen_name", **scope)
    exports = {}
    for file_format in formats:
        # Reuse the Parquet export if available: reading it is cheaper than rerunning the hashtag search.
        source = exports.get("parquet", posts)
        exports[file_format] = export_files(
            source, export_location, file_format, ["topic"]
        )
    return union_tagged(exports, "format").select("format", *posts.columns)


def scan_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load whole text files into a corpus of numbered lines, keeping each book's latest edition.

    Writes ``book_lines`` and ``rejected_files``. Neither is rewritten if the input files are unchanged.
    """
    output = resolve_output_location(spark, output_dir)
    files = read_input(spark, data_dir, "book_files")
    validated = validate_files(files)
    fingerprint = fingerprint_inputs(spark, data_dir, "book_files")
    Table(output / "rejected_files").ensure(
        lambda: rejected(validated, files.columns), fingerprint
    )
    lines = split_lines(get_latest_editions(validated)).withColumnRenamed(
        "linenumber", "line_pos"
    )
    return (
        Table(output / "book_lines")
        .ensure(lambda: lines, fingerprint)
        .withColumnRenamed("line_pos", "linenumber")
    )


def load_lexicons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse user-supplied lexicon files into typed lexicon tables.

    Writes ``afinn``, ``bing`` and ``nrc``, and ``rejected_lexicon_lines`` with the line number and rejection reason.
    """
    output = resolve_output_location(spark, output_dir)
    lines = read_input(spark, data_dir, "lexicon_files")
    parsed = parse_lexicon_lines(lines)
    Table(output / "rejected_lexicon_lines").replace(rejected(parsed, lines.columns))
    entries = deduplicate_lexicon_entries(parsed)
    lexicons = {
        kind: Table(output / kind).replace(
            entries.filter(F.col("lexicon") == kind).select("word", column)
        )
        for kind, column in LEXICON_KINDS.items()
    }
    return union_tagged(lexicons, "lexicon").select(
        "lexicon", "word", "sentiment", "value"
    )
