"""DuckDB reference queries for the jobs in ``correlations``."""

from lexiloom.plans.common_sql import BOOK_CTES, PHI, STOP_WORDS

SECTION_WORDS_SQL = f"""
WITH {BOOK_CTES}
SELECT book, linenumber // 80 AS section, word FROM book_words WHERE section > 0 AND word NOT IN {STOP_WORDS}
"""


def _build_correlations_sql(keep: str, first: str) -> str:
    """Build a pairwise phi coefficient query. The ``keep`` predicate filters both words; ``first`` filters item1."""
    return f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY book, word) AS n, count(*) OVER (PARTITION BY book) AS total
        FROM ({SECTION_WORDS_SQL})
    ),
    presence AS (SELECT DISTINCT book, section, word FROM counted WHERE {keep}),
    words AS (SELECT book, word, count(*) AS holders FROM presence GROUP BY ALL),
    sizes AS (SELECT book, count(DISTINCT section) AS units FROM presence GROUP BY book),
    meetings AS (
        SELECT book, x.word AS item1, y.word AS item2, count(*) AS shared
        FROM (FROM presence WHERE {first}) x JOIN presence y USING (book, section) GROUP BY ALL
    ),
    pairs AS (
        SELECT book, x.word AS item1, y.word AS item2, x.holders AS a, y.holders AS b
        FROM (FROM words WHERE {first}) x JOIN words y USING (book) WHERE x.word <> y.word
    )
    SELECT book, item1, item2, {PHI} AS correlation
    FROM (SELECT *, coalesce(shared, 0) AS c FROM pairs LEFT JOIN meetings USING (book, item1, item2))
    JOIN sizes USING (book)
    """


WORD_CORRELATIONS_SQL = _build_correlations_sql(
    keep="n >= 10 AND 1000 * n >= total", first="true"
)

RARE_WORD_CORRELATIONS_SQL = f"""
WITH presence AS (
    SELECT DISTINCT * FROM ({SECTION_WORDS_SQL}) QUALIFY count(*) OVER (PARTITION BY book, word) >= 5
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY book, word) AS holders,
           count(DISTINCT section) OVER (PARTITION BY book) AS units
    FROM presence
),
meetings AS (
    SELECT book, x.word AS item1, y.word AS item2, x.holders AS a, y.holders AS b, x.units, count(*) AS c
    FROM counted x JOIN counted y USING (book, section) WHERE x.word < y.word GROUP BY ALL
)
SELECT book, item1, item2, c AS sections, {PHI} AS correlation FROM meetings WHERE round(correlation, 9) > 0.5
"""

CORRELATED_WITH_SQL = _build_correlations_sql(keep="n >= 10", first="word = 'jane'")

TOP_CORRELATES_SQL = f"""
WITH leaders AS (
    FROM ({_build_correlations_sql(keep="n >= 10", first="word IN ('jane', 'letter', 'garden')")})
    WHERE correlation IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY book, item1 ORDER BY round(correlation, 9) DESC) <= 6
)
SELECT * EXCLUDE (mean), (dense_rank() OVER (PARTITION BY book ORDER BY round(mean, 9), item2))::INT AS level
FROM (SELECT *, avg(correlation) OVER (PARTITION BY book, item2) AS mean FROM leaders)
"""

CORRELATION_NETWORK_SQL = f"""
SELECT book, item1 AS src, item2 AS dst, correlation FROM ({WORD_CORRELATIONS_SQL})
WHERE round(correlation, 9) > 0.15
"""

CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (FROM ({WORD_CORRELATIONS_SQL}) WHERE round(correlation, 9) > 0.5),
reached(book, word, origin) AS (
    SELECT book, item1, item1 FROM links
    UNION
    SELECT links.book, item2, origin FROM reached JOIN links ON links.book = reached.book AND item1 = word
    WHERE origin < item2
)
SELECT *, count(*) OVER (PARTITION BY book, cluster) AS size
FROM (SELECT book, word, min(origin) AS cluster FROM reached GROUP BY book, word)
"""
