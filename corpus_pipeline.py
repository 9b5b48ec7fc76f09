"""Turns raw documents into packed training sequences in five stages.

Each stage consumes the previous stage's output. All but the last preserve the schema of ``documents``.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiloom.llm.decontamination import flag_contaminated
from lexiloom.llm.jaccard_join import find_near_duplicate_groups
from lexiloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from lexiloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lexiloom.llm.suffix_dedup import PassageThreshold, remove_long_repeats
from lexiloom.llm.tables import has_corpus_table, read_corpus_table
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, release
from lexiloom.sources.inputs import InputError
from lexiloom.sources.tables import Table

LONG_PASSAGE_THRESHOLD = PassageThreshold(min_bytes=400, min_words=51)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with an ambiguous language, null text or no letters.

    The model is loaded from the ``language_model`` table (see ``LanguageModel.as_table``) if it exists, and otherwise
    fitted on the ``lang`` column. Raises ``InputError`` if both are missing. If ``lang`` is entirely null, no language
    can be identified: the stage warns and keeps every document that contains a letter.

    Texts are never truncated, and duplicate rows are classified independently. Empty input gives empty output. Other
    columns pass through unchanged, regardless of their names.
    """
    if has_corpus_table(spark, sf_dir, "language_model"):
        model = LanguageModel.from_table(
            read_corpus_table(spark, sf_dir, "language_model")
        )
    elif "lang" in docs.columns:
        model = fit_language_model(docs)
    else:
        raise InputError(
            f"the documents have no column lang, and {sf_dir} has no language_model.parquet"
        )
    if not model.dictionaries:
        warnings.warn(
            "no language is known, so none is rejected; supply language_model.parquet",
            stacklevel=2,
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(_wrap_rows(docs), model)
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group and one row per (id, text) pair.

    Documents with a null id or no words belong to no group and are kept. Texts are never truncated.
    Empty input gives empty output. Other columns pass through unchanged, regardless of their names.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = _wrap_rows(docs).join(duplicate_ids, "doc_id", "left_anti")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
        )
        deduplicated = deduplicated.withColumn("turn", row_number).filter("turn = 1")
    return deduplicated.select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least 400 bytes or over 50 words, and recompute ``n_chars``.

    Every document is kept, even if its text becomes empty, as happens with duplicate rows. Null text stays null, and
    texts are searched in full. Empty input gives empty output. Other columns pass through, regardless of their names.
    """
    cleaned = remove_long_repeats(docs, LONG_PASSAGE_THRESHOLD)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Texts are searched in full, and duplicate rows are checked independently. Empty input
    gives empty output, and an empty benchmark drops nothing. Other columns pass through, regardless of their names.
    """
    flagged = flag_contaminated(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece, with its token ``ids``, a position in a sequence.

    Null or empty text becomes a single end token, long texts span multiple sequences, and duplicate rows are packed
    separately. Empty input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    pieces = materialize(
        tokenize_into_pieces(docs).withColumn("serial", F.monotonically_increasing_id())
    )
    placements = pack_pieces(pieces.select("serial", "length")).drop("length")
    return (
        pieces.join(placements, "serial")
        .drop("serial")
        .withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    Returns the packed pieces with their token ids. If ``output_dir`` is set, also writes the tables ``clean_documents``
    (the input to the packing stage) and ``sequences`` (one row of token ids per training sequence).
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        release(*checkpoints[:-1])
        docs = materialize(stage(spark, docs, sf_dir))
        checkpoints = [*checkpoints[-1:], docs]
    clean_docs, pieces = checkpoints
    if output_dir:
        output = Location(spark, str(output_dir))
        Table(output / "clean_documents").replace(clean_docs)
        Table(output / "sequences").replace(assemble_sequences(pieces))
    release(clean_docs)
    return pieces


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
