"""Word co-occurrence and correlation jobs. Jobs process all books unless ``books`` specifies a subset.

Each book is split into sections of ``section_lines`` lines. The first section (front matter) is excluded,
as are stop words and words that occur fewer than ``min_count`` times. ``correlation`` is the phi coefficient
over the remaining sections, and is null for a word that appears in all of them. All-pairs jobs also require a
relative frequency of at least ``min_share``, which bounds the number of pairs per book. Jobs with a cutoff accept
``min_share=0``, in which case a threshold join finds the pairs above the cutoff among all words meeting ``min_count``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score
from lexiloom.graphs.components import connected_components
from lexiloom.graphs.vertices import vertices
from lexiloom.operators.cooccurrence import (
    symmetrize_pairs,
    section_correlations,
    seed_correlations,
)
from lexiloom.operators.lines import (
    SECTION_LINES,
    number_lines,
    filter_books,
    get_section_index,
)
from lexiloom.operators.ranking import get_top_k_with_ties, with_axis_order
from lexiloom.operators.threshold_join import find_correlations_above
from lexiloom.operators.tokens import drop_stop_words, tokenize
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.inputs import read_input
from lexiloom.sources.tables import Table

MIN_COUNT = 10
MIN_SHARE = 0.001


def section_words(
    spark: SparkSession,
    data_dir: str,
    *,
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
) -> DataFrame:
    """Return one row per token with its book and section index, excluding stop words."""
    lines = number_lines(filter_books(read_input(spark, data_dir, "book_lines"), books))
    sections = lines.select(
        "book", get_section_index("linenumber", section_lines).alias("section"), "text"
    )
    tokens = tokenize(sections.filter(F.col("section") > 0)).drop("pos")
    return drop_stop_words(tokens, read_input(spark, data_dir, "stop_words"))


def word_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
    min_count: int = MIN_COUNT,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Correlate every ordered pair of a book's frequent words, including pairs that never co-occur."""
    tokens = section_words(spark, data_dir, books=books, section_lines=section_lines)
    return symmetrize_pairs(section_correlations(tokens, min_count, min_share))


def rare_word_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = 0.5,
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
    min_count: int = 5,
) -> DataFrame:
    """Find each book's word pairs correlated above ``cutoff``, with no ``min_share`` filter so rare names are included.

    Each pair appears once, with ``item1`` < ``item2``. ``sections`` is the number of sections containing both words.
    """
    tokens = section_words(spark, data_dir, books=books, section_lines=section_lines)
    return find_correlations_above(tokens, min_count, cutoff)


def correlated_with(
    spark: SparkSession,
    data_dir: str,
    *,
    word: str = "jane",
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Correlate ``word`` with every other word in each book. Both words must occur at least ``min_count`` times."""
    tokens = section_words(spark, data_dir, books=books, section_lines=section_lines)
    return seed_correlations(tokens, [word], min_count)


def top_correlates(
    spark: SparkSession,
    data_dir: str,
    *,
    words: Sequence[str] = ("jane", "letter", "garden"),
    top: int = 6,
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return the most correlated words per book and seed word, including ties, with a chart axis order."""
    tokens = section_words(spark, data_dir, books=books, section_lines=section_lines)
    pairs = seed_correlations(tokens, words, min_count)
    top_pairs = get_top_k_with_ties(
        pairs, top, round_score("correlation"), ["book", "item1"]
    )
    return with_axis_order(top_pairs, "item2", F.avg("correlation"), ["book"])


def correlation_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: float = 0.15,
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
    min_count: int = MIN_COUNT,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Build each book's graph of words whose correlation is above a cutoff, with edges in both directions.

    Writes ``correlation_edges`` and ``correlation_vertices``.
    """
    output = resolve_output_location(spark, output_dir)
    tokens = section_words(spark, data_dir, books=books, section_lines=section_lines)
    pairs = _find_pairs_above_cutoff(tokens, min_count, min_share, cutoff)
    edges = Table(output / "correlation_edges").replace(
        _to_edges(symmetrize_pairs(pairs))
    )
    Table(output / "correlation_vertices").replace(vertices(edges, ["book"]))
    return edges


def correlation_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = 0.5,
    books: Sequence[str] = (),
    section_lines: int = SECTION_LINES,
    min_count: int = MIN_COUNT,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Group each book's strongly correlated words into topical clusters using connected components."""
    tokens = section_words(spark, data_dir, books=books, section_lines=section_lines)
    pairs = _find_pairs_above_cutoff(tokens, min_count, min_share, cutoff)
    clusters = connected_components(_to_edges(pairs), ["book"])
    return clusters.withColumnsRenamed({"name": "word", "component": "cluster"})


def _find_pairs_above_cutoff(
    tokens: DataFrame, min_count: int, min_share: float, cutoff: float
) -> DataFrame:
    if min_share == 0:
        return find_correlations_above(tokens, min_count, cutoff).drop("sections")
    return section_correlations(tokens, min_count, min_share).filter(
        round_score("correlation") > cutoff
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed({"item1": "src", "item2": "dst"})
