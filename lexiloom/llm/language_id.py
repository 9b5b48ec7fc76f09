"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a raw-content Zstandard dictionary of sampled passages. A text is compressed with every
dictionary, in short chunks so that matches come from the dictionary rather than from earlier in the text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.llm.columns import text_or_empty, with_struct_fields
from lexiloom.operators.ranking import get_top_k

UNDETERMINED = "und"
# Cap the number of languages because their dictionaries are broadcast.
MAX_LANGUAGES = 256

_CHUNK_BYTES = 512
# Header overhead of a single-block Zstandard frame.
_FRAME_BYTES = 9
_LETTER_CANDIDATE_PATTERN = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, in descending order of training text size."""

    dictionaries: dict[str, bytes]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame so it can be saved and applied to an unlabelled corpus."""
        rows = [
            (position, *entry)
            for position, entry in enumerate(self.dictionaries.items())
        ]
        return spark.createDataFrame(rows, "place int, lang string, dictionary binary")

    @classmethod
    def from_table(cls, table: DataFrame) -> "LanguageModel":
        rows = table.orderBy("place").limit(MAX_LANGUAGES + 1).collect()
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        return cls({row.lang: bytes(row.dictionary) for row in rows})


def fit_language_model(
    labelled_docs: DataFrame, passages: int = 2048, passage_chars: int = 192
) -> LanguageModel:
    """Build each ``lang``'s dictionary from at most ``passages`` distinct passages of ``passage_chars`` characters.

    Passages are sampled by hash from the full length of every ``text``. Rows with no language or no text are ignored.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    ).select("lang", "text")
    n_passages = F.ceil(F.length("text") / passage_chars)
    passage_counts = dict(
        texts.groupBy("lang").agg(F.sum(n_passages)).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not passage_counts:
        return LanguageModel({})

    rates = F.create_map(
        *(
            F.lit(x)
            for lang, total in passage_counts.items()
            for x in (lang, 3 * passages / total)
        )
    )
    indexed = texts.withColumns(
        {"seed": F.xxhash64("text"), "rate": rates[F.col("lang")]}
    )
    indexed = indexed.withColumn(
        "number", F.explode(F.sequence(F.lit(0), n_passages.cast("int") - 1))
    )
    sampled = indexed.filter(
        F.xxhash64("seed", "number") / 2.0**64 + 0.5 <= F.col("rate")
    )
    passage = F.substr(
        "text", F.col("number") * passage_chars + 1, F.lit(passage_chars)
    )
    candidates = sampled.select("lang", passage.alias("passage")).distinct()
    samples = {
        lang: []
        for lang in sorted(
            passage_counts, key=lambda lang: (-passage_counts[lang], lang)
        )
    }
    selected = get_top_k(
        candidates, passages, [F.xxhash64("passage")], ["lang"]
    ).select("rank", "lang", "passage")
    for _, lang, text in sorted(selected.collect()):
        samples[lang].append(_normalise_text(text))
    return LanguageModel(
        {lang: b"".join(sample).ljust(8) for lang, sample in samples.items()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, its margin ``score`` from 0 to 1, and ``rejected``, true if the score is below ``min_margin``.

    The margin is the fraction of bytes saved relative to the second-best language, or 1 if there is only one. Ties
    go to the language with more training text. Texts are never truncated. A text that is null or has no letters is
    rejected as ``und`` with score 0, as is every text if the model has no languages.

    Each row is classified by its ``text`` alone, so ids may be null or duplicated. Empty input produces empty output.
    Other columns pass through unless their names collide with the output columns.
    """
    dictionaries = docs.sparkSession.sparkContext.broadcast(model.dictionaries)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in dictionaries.value.items()
        }
        result_type = pa.struct(
            [
                ("lang_pred", pa.string()),
                ("score", pa.float64()),
                ("rejected", pa.bool_()),
            ]
        )
        for texts in batches:
            yield pa.array(
                [
                    _identify_language(text.as_py(), compressors, min_margin)
                    for text in texts
                ],
                result_type,
            )

    # Mark the UDF nondeterministic; otherwise a filter on the result would make Spark compress every text twice.
    return with_struct_fields(docs, identify.asNondeterministic()(text_or_empty()))


def _identify_language(
    text: str, compressors: dict[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple[str, float, bool]:
    if not compressors or not any(
        match[0].isalpha() for match in _LETTER_CANDIDATE_PATTERN.finditer(text)
    ):
        return UNDETERMINED, 0.0, True
    data = _normalise_text(text)
    chunks = [
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    ]
    overhead = _FRAME_BYTES * len(chunks)
    sizes = {
        lang: sum(map(len, map(zstd.compress, chunks))) - overhead
        for lang, zstd in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
    return best, margin, margin < min_margin


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=2,
        hash_log=17,
        chain_log=16,
        window_log=20,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalise_text(text: str) -> bytes:
    return f" {text.lower()}".encode()
