"""DuckDB reference queries for the expected output of the ``posts`` jobs."""

from lexiloom.plans.common_sql import PHI, POST_CTES, STOP_WORDS, WORDS

TOKENIZE_WORDS_SQL = f"""
WITH {POST_CTES}
SELECT id, utc AS created, pos, word, nullif(regexp_extract(word, '[a-z'']+'), '') AS letters
FROM unique_posts JOIN post_words USING (id)
"""

TOKENIZE_NGRAMS_SQL = f"""
WITH {POST_CTES},
sized AS (SELECT id, {WORDS} AS words, unnest([2, 4]) AS n FROM unique_posts)
SELECT id, n, pos::INT AS pos, array_to_string(words[pos:pos + n - 1], ' ') AS ngram
FROM (SELECT *, unnest(generate_series(1, len(words) - n + 1)) AS pos FROM sized)
"""

LOAD_STOP_WORDS_SQL = f"""
WITH {POST_CTES},
custom(word) AS (
    SELECT unnest(string_split('a aber al amp b c d el f g h http https i it m n o q rt t t.co th u w', ' '))
)
SELECT word, word IN {STOP_WORDS} AS in_standard, word IN (FROM custom) AS in_custom, count(id) AS n
FROM ({STOP_WORDS} UNION FROM custom) LEFT JOIN post_words USING (word) GROUP BY word
"""

HASHTAG_CORRELATIONS_SQL = f"""
WITH {POST_CTES},
kept AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS holders FROM post_hashtags QUALIFY holders >= 10),
pairs AS (
    SELECT x.hashtag, y.hashtag AS partner, x.holders AS a, y.holders AS b, count(*) AS c,
           (SELECT count(DISTINCT id) FROM kept) AS units
    FROM kept x JOIN kept y ON x.id = y.id AND x.hashtag <> y.hashtag GROUP BY 1, 2, 3, 4
)
SELECT hashtag, partner, c AS posts, {PHI} AS correlation FROM pairs WHERE correlation IS NOT NULL
QUALIFY rank() OVER (PARTITION BY hashtag ORDER BY round(correlation, 9) DESC) <= 6
"""
