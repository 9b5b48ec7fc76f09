"""DuckDB reference queries for the exact (non-approximate) jobs in ``books``."""

from lexiloom.plans.common_sql import BOOK_CTES, PEARSON, STOP_WORDS, WORDS

ANNOTATED_TOKENS_SQL = f"WITH {BOOK_CTES} FROM book_words"

NUMBER_CHAPTERS_SQL = f"""
WITH {BOOK_CTES}
SELECT book, chapter, CASE WHEN chapter > 0 THEN arg_min(text, linenumber) END AS heading,
       min(linenumber) AS first_line, max(linenumber) AS last_line,
       coalesce(sum(len({WORDS})), 0)::BIGINT AS tokens
FROM numbered_lines GROUP BY book, chapter
"""

FREQUENT_WORDS_SQL = f"""
WITH {BOOK_CTES}
SELECT word, count(*) AS n, (row_number() OVER (ORDER BY count(*), word))::INT AS level
FROM book_words WHERE word NOT IN {STOP_WORDS} GROUP BY word HAVING n > 600
"""

TERM_FREQUENCY_SQL = f"WITH {BOOK_CTES} FROM word_counts"

TF_HISTOGRAM_SQL = f"""
WITH {BOOK_CTES}
SELECT book, bin, (bin - 1) / 30000 AS bin_low, bin / 30000 AS bin_high, count(*) AS words
FROM (SELECT book, least(30000 * n // total + 1, 30)::INT AS bin FROM word_counts WHERE 1000 * n <= total)
GROUP BY book, bin
"""

ZIPF_RANKS_SQL = f"""
WITH {BOOK_CTES}
SELECT *, row_number() OVER (PARTITION BY book ORDER BY n DESC, word) AS rank, n / total AS term_frequency,
       pow(10, -0.62 - 1.1 * log10(rank)) AS expected_tf
FROM word_counts
"""

ZIPF_FIT_SQL = f"""
SELECT book, count(*) AS words, CASE WHEN min(y) < max(y) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(y) < max(y) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM (SELECT book, log10(rank) AS x, log10(term_frequency) AS y FROM ({ZIPF_RANKS_SQL})) GROUP BY book
"""

BOOK_VOCABULARY_CORRELATION_SQL = f"""
WITH {BOOK_CTES},
shares AS (
    SELECT book, n / sum(n) OVER (PARTITION BY book) AS own,
           nullif(sum(n) OVER (PARTITION BY word) - n, 0)
               / (sum(n) OVER () - sum(n) OVER (PARTITION BY book)) AS y
    FROM word_counts WHERE word NOT IN {STOP_WORDS}
)
SELECT book, count(*) AS words, count(y) AS shared, round({PEARSON}, 9) AS r
FROM (SELECT *, CASE WHEN y IS NOT NULL THEN own END AS x FROM shares) GROUP BY book
"""
