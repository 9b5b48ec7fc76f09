"""Load sentiment lexicons and stop word lists. They are licensed separately, so users must supply their own."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.operators.joins import labels
from lexiloom.operators.sentiment import EMOTIONS, POLARITIES
from lexiloom.sources.books import validate_files, read_text_files, split_lines
from lexiloom.sources.quarantine import filter_valid_rows

# Maps each lexicon kind to the column that holds a word's score or label.
LEXICON_KINDS = {"afinn": "value", "bing": "sentiment", "nrc": "sentiment"}


def read_lexicon_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a file of ``word,score`` or ``word,label`` lines into the ``lexicon_files`` schema."""
    lines = split_lines(filter_valid_rows(validate_files(read_text_files(spark, path))))
    return lines.select(F.lit(kind), "linenumber", "text").toDF(
        "lexicon", "line_no", "line"
    )


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed ``word``, ``sentiment`` and ``value`` columns, with a ``reason`` if it is invalid."""
    fields = F.split(F.lower("line"), ",")
    word = F.trim(F.get(fields, 0))
    score_or_label = F.trim(F.get(fields, 1))
    kind = F.col("lexicon")
    reason = (
        F.when(~kind.isin(*LEXICON_KINDS), "unknown lexicon")
        .when(F.coalesce(F.trim("line"), F.lit("")) == "", "empty line")
        .when(F.size(fields) != 2, "not two fields")
        .when(word == "", "empty word")
        .when(
            (kind == "afinn") & ~score_or_label.rlike(r"^-?[0-5]\z"),
            "score is not a whole number from -5 to 5",
        )
        .when((kind == "bing") & ~score_or_label.isin(*POLARITIES), "unknown polarity")
        .when(
            (kind == "nrc") & ~score_or_label.isin(*POLARITIES, *EMOTIONS),
            "unknown polarity or emotion",
        )
    )
    return lines.withColumns(
        {
            "word": word,
            "sentiment": F.when(kind != "afinn", score_or_label),
            "value": F.when(kind == "afinn", score_or_label.try_cast("int")),
            "reason": reason,
        }
    )


def deduplicate_lexicon_entries(parsed_lines: DataFrame) -> DataFrame:
    """Return the distinct valid entries. If a word has multiple scores, keep the one with the highest line number."""
    entries = filter_valid_rows(parsed_lines).groupBy("lexicon", "word", "sentiment")
    return entries.agg(F.max_by("value", "line_no").alias("value"))


def load_default_stop_words(
    spark: SparkSession, language: str = "english"
) -> DataFrame:
    """Load Spark's short built-in stop word list into the ``stop_words`` schema."""
    return labels(
        spark, "word", StopWordsRemover.loadDefaultStopWords(language)
    ).withColumn("lexicon", F.lit("spark"))
