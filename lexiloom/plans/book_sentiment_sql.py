"""DuckDB reference queries for the jobs in ``book_sentiment``."""

from lexiloom.plans.common_sql import BING, BOOK_CTES, LEXICON_CTES, PEARSON

LEXICON_COMPARISON_SQL = f"""
WITH {BOOK_CTES}, {LEXICON_CTES}
SELECT book, method, linenumber // 80 AS index,
       (sum(negative) FILTER (method <> 'AFINN'))::BIGINT AS negative,
       (sum(positive) FILTER (method <> 'AFINN'))::BIGINT AS positive, sum(score)::BIGINT AS sentiment
FROM book_words JOIN method_words USING (word) GROUP BY ALL
"""

AFINN_TRAJECTORY_SQL = f"""
SELECT book, method, index, sentiment FROM ({LEXICON_COMPARISON_SQL}) WHERE method = 'AFINN'
"""

NET_SENTIMENT_TRAJECTORY_SQL = (
    f"FROM ({LEXICON_COMPARISON_SQL}) WHERE method <> 'AFINN'"
)

TRAJECTORY_AGREEMENT_SQL = f"""
WITH scores AS ({LEXICON_COMPARISON_SQL}),
paired AS (
    SELECT book, one.method AS method1, two.method AS method2, one.sentiment AS x, two.sentiment AS y
    FROM scores one JOIN scores two USING (book, index)
),
wanted AS (
    SELECT book, unnest(['AFINN', 'AFINN', 'Bing et al.']) AS method1,
           unnest(['Bing et al.', 'NRC', 'NRC']) AS method2
    FROM (SELECT DISTINCT book FROM book_lines)
)
SELECT book, method1, method2, count(x) AS blocks, round({PEARSON}, 9) AS r
FROM wanted LEFT JOIN paired USING (book, method1, method2) GROUP BY book, method1, method2
"""

BOOK_SENTIMENT_WORDS_SQL = f"""
WITH {BOOK_CTES}
SELECT book, sentiment, word, n, (dense_rank() OVER (PARTITION BY book ORDER BY n, word))::INT AS level
FROM (
    FROM word_counts JOIN {BING} USING (word)
    QUALIFY rank() OVER (PARTITION BY book, sentiment ORDER BY n DESC) <= 10
)
"""

CHAPTER_SENTIMENT_SQL = f"""
WITH {BOOK_CTES}
SELECT *, (row_number() OVER (PARTITION BY book ORDER BY negative_share DESC, chapter))::INT AS rank
FROM (
    SELECT book, chapter, count(*) AS tokens,
           count(*) FILTER (word IN (SELECT word FROM bing WHERE sentiment = 'positive')) AS positive,
           count(*) FILTER (word IN (SELECT word FROM bing WHERE sentiment = 'negative')) AS negative,
           avg((word IN (SELECT word FROM bing WHERE sentiment = 'negative'))::INT) AS negative_share
    FROM book_words GROUP BY book, chapter
)
"""

NEGATED_WORDS_SQL = f"""
WITH {BOOK_CTES}
SELECT word1, word2, value, count(*) AS n FROM word_runs JOIN afinn ON word = word2
WHERE word1 IN ('no', 'never', 'without', 'not') GROUP BY ALL
"""

NEGATION_CONTRIBUTION_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY word1 ORDER BY contribution, word2))::INT AS level
FROM (
    SELECT *, n * value AS contribution, contribution > 0 AS is_positive,
           (row_number() OVER (PARTITION BY word1 ORDER BY abs(n * value) DESC, n DESC, word2))::INT AS rank
    FROM ({NEGATED_WORDS_SQL}) WHERE word1 <> 'never' QUALIFY rank <= 20
)
"""

BOOK_POLARITY_COUNTS_SQL = f"""
WITH {BOOK_CTES} SELECT book, sentiment, word, n FROM word_counts JOIN {BING} USING (word)
"""
