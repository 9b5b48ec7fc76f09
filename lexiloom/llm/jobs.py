"""Prebuilt jobs that apply each corpus operator to the tables in a data directory and return per-row results."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.llm.columns import text_or_empty
from lexiloom.llm.decontamination import flag_contaminated
from lexiloom.llm.embedding_dedup import find_near_duplicate_vectors
from lexiloom.llm.exact_dedup import find_exact_duplicate_groups
from lexiloom.llm.hard_negatives import mine_hard_negatives
from lexiloom.llm.jaccard_join import find_near_duplicate_groups
from lexiloom.llm.language_id import fit_language_model, identify_languages
from lexiloom.llm.license_scan import scan_licenses
from lexiloom.llm.packing import tokenize_into_pieces, pack_pieces
from lexiloom.llm.sharding import assign_shards, build_shard_table
from lexiloom.llm.suffix_dedup import report_repeats
from lexiloom.llm.tables import has_corpus_table, read_corpus_table
from lexiloom.llm.toxicity import fit_toxicity, score_toxicity
from lexiloom.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_rules, url_path
from lexiloom.llm.whitening import fit_whitening, whiten
from lexiloom.operators.joins import join_lookup

SHARDS = 64

SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def held_out() -> Column:
    """Flag the 25% of documents held out from training. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte passages, with a digest of the remaining text.

    ``n_repeated_words`` counts the words in repeats of over 50 words, and ``text`` has both kinds of repeat removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return report_repeats(
        docs.withColumn("n_bytes", F.octet_length(text_or_empty()).cast("long"))
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        "text",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def sharding(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Assign each document to a lookup table slot and the shard that owns it."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), build_shard_table(shards)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label at a cosine similarity threshold of 0.98.

    Reports each vector's matches, its group, and whether it is the group's representative.
    """
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``SITE_RULES``, falling back to rules mined from labelled pages.

    Labels come from the ``url_labels`` table (``url``, ``blocked``) if it exists. Otherwise a page inherits the label
    of the document whose id ends its path: blocked if that document is toxic or low quality, and allowed if not.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    if has_corpus_table(spark, data_dir, "url_labels"):
        url_labels = read_corpus_table(spark, data_dir, "url_labels")
    else:
        doc_labels = (
            read_corpus_table(spark, data_dir, "labels")
            .dropna(subset="doc_id")
            .groupBy("doc_id")
        )
        doc_labels = doc_labels.agg(
            F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias(
                "blocked"
            )
        )
        doc_id = F.regexp_extract(
            url_path(F.col("url")), r"/(\d+)(?:/|\.\w+)?$", 1
        ).try_cast("long")
        url_labels = join_lookup(
            pages.withColumn("doc_id", doc_id).dropna(subset="doc_id"),
            doc_labels,
            ["doc_id"],
        )
    site_rules = spark.createDataFrame(
        pa.table(list(zip(*SITE_RULES)), ["verdict", "host", "path"])
    )
    return filter_urls(pages, site_rules, mine_rules(url_labels)).drop("url")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results, training on documents not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences and rights notices in each document, and the positions of its base phrases."""
    phrases = F.col("phrases")
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document piece."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def hard_negatives(
    spark: SparkSession, data_dir: str, anchors: str = "true"
) -> DataFrame:
    """Mine training triplets for vectors matching the SQL predicate ``anchors``, drawing negatives from all vectors."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"), F.expr(anchors)
    )


def whitening(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Add a ``whitened`` column with each vector's leading principal components, scaled to unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, components))


def packing_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid storing tokens."""
    pieces = (
        tokenize_into_pieces(docs, tokenizer_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces)
