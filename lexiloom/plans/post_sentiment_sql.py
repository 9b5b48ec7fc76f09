"""DuckDB reference queries for the expected output of the ``post_sentiment`` jobs."""

from lexiloom.plans.common_sql import BING, NRC, POST_CTES
from lexiloom.plans.loading_sql import LOAD_LEXICONS_SQL

_COMPARISON_CLOUD_QUERY_TAIL = """
rates AS (SELECT *, n / sum(n) OVER (PARTITION BY sentiment) AS rate FROM matches),
cells AS (
    SELECT word, unnest((SELECT list(DISTINCT sentiment) FROM matches)) AS sentiment
    FROM (SELECT DISTINCT word FROM matches)
),
deviations AS (
    SELECT word, sentiment, coalesce(rate, 0) - avg(coalesce(rate, 0)) OVER (PARTITION BY word) AS weight
    FROM cells LEFT JOIN rates USING (word, sentiment)
),
strongest AS (
    FROM deviations QUALIFY row_number() OVER (PARTITION BY word ORDER BY round(weight, 9) DESC, sentiment) = 1
)
SELECT *, (row_number() OVER (ORDER BY round(weight, 9) DESC, word))::INT AS rank
FROM strongest QUALIFY rank <= 100
"""

LEXICON_UNION_SQL = """
SELECT word, value, NULL::VARCHAR AS sentiment, 'afinn' AS lexicon FROM afinn
UNION ALL SELECT word, NULL, sentiment, 'bing' FROM bing
UNION ALL SELECT word, NULL, sentiment, 'nrc' FROM nrc
"""

EMOTION_WORDS_SQL = f"""
WITH {POST_CTES}
SELECT word, sentiment, count(id) AS n FROM {NRC} LEFT JOIN post_words USING (word)
WHERE sentiment = 'surprise' GROUP BY ALL
"""

SENTIMENT_WORD_COUNTS_SQL = f"""
WITH {POST_CTES} SELECT word, sentiment, count(*) AS n FROM post_words JOIN {BING} USING (word) GROUP BY ALL
"""

TOP_SENTIMENT_WORDS_SQL = f"""
SELECT sentiment, word, n, (dense_rank() OVER (ORDER BY n, word))::INT AS level
FROM (FROM ({SENTIMENT_WORD_COUNTS_SQL}) QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10)
"""

COMPARISON_CLOUD_SQL = f"""
WITH matches AS (FROM ({SENTIMENT_WORD_COUNTS_SQL}) JOIN {NRC} USING (word, sentiment)), {_COMPARISON_CLOUD_QUERY_TAIL}
"""

EMOTION_CLOUD_SQL = f"""
WITH {POST_CTES},
matches AS (SELECT word, sentiment, count(*) AS n FROM post_words JOIN {NRC} USING (word) GROUP BY ALL),
{_COMPARISON_CLOUD_QUERY_TAIL}
"""

CAST_MATRIX_SQL = f"""
WITH {POST_CTES}
FROM (SELECT word, sentiment FROM post_words JOIN {NRC} USING (word))
PIVOT (count(*) FOR sentiment IN (
    'anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust', 'negative', 'positive'
))
WHERE anger + anticipation + disgust + fear + joy + sadness + surprise + trust + negative + positive > 0
"""

POST_SENTIMENT_SCORES_SQL = f"""
WITH {POST_CTES},
marked AS (
    SELECT *, lag(word) OVER (PARTITION BY id ORDER BY pos) IN ('no', 'never', 'without', 'not') AS flipped
    FROM post_words LEFT JOIN afinn USING (word)
)
SELECT id, count(word) AS tokens, count(value) AS matched, count(value) FILTER (flipped) AS negated,
       coalesce(sum(value), 0)::BIGINT AS score,
       coalesce(sum(CASE WHEN flipped THEN -value ELSE value END), 0)::BIGINT AS adjusted_score
FROM unique_posts LEFT JOIN marked USING (id) GROUP BY id
"""

REPLY_THREAD_SENTIMENT_SQL = f"""
WITH RECURSIVE {POST_CTES},
threads AS (
    SELECT id, id AS root_id, 0 AS depth FROM unique_posts
    WHERE reply_to_sid IS NULL OR reply_to_sid NOT IN (SELECT id FROM posts)
    UNION ALL
    SELECT reply.id, root_id, depth + 1 FROM threads JOIN unique_posts reply ON reply_to_sid = threads.id
)
SELECT root_id, count(*) - 1 AS replies, max(depth) AS depth,
       (sum(score) FILTER (id = root_id))::BIGINT AS root_score,
       (sum(score) FILTER (id <> root_id))::BIGINT AS reply_score
FROM threads JOIN post_scores USING (id) GROUP BY root_id HAVING replies > 0
"""

LEXICON_DISAGREEMENTS_SQL = f"""
WITH {POST_CTES},
calls AS (
    SELECT DISTINCT lexicon, word,
           CASE WHEN value > 0 THEN 'positive' WHEN value < 0 THEN 'negative' ELSE sentiment END AS polarity
    FROM ({LEXICON_UNION_SQL}) WHERE polarity IN ('positive', 'negative')
),
disputed AS (
    SELECT DISTINCT word FROM calls one JOIN calls other USING (word)
    WHERE one.lexicon <> other.lexicon AND one.polarity <> other.polarity
),
polarities AS (SELECT lexicon, word, if(count(*) = 2, 'both', min(polarity)) AS polarity FROM calls GROUP BY ALL)
SELECT word, value AS afinn_value, bing.polarity AS bing_polarity, nrc.polarity AS nrc_polarity,
       count(id) AS n, count(DISTINCT id) AS posts
FROM disputed LEFT JOIN afinn USING (word) LEFT JOIN (FROM polarities WHERE lexicon = 'bing') bing USING (word)
LEFT JOIN (FROM polarities WHERE lexicon = 'nrc') nrc USING (word) LEFT JOIN post_words USING (word) GROUP BY ALL
"""

RESCORE_POSTS_SQL = f"""
WITH {POST_CTES},
editions AS (
    SELECT word, coalesce(afinn.value, 0) AS old_value, coalesce(edition.value, 0) AS new_value
    FROM afinn FULL JOIN (FROM ({LOAD_LEXICONS_SQL}) WHERE lexicon = 'afinn') edition USING (word)
)
SELECT id, coalesce(sum(old_value), 0)::BIGINT AS old_score, coalesce(sum(new_value), 0)::BIGINT AS new_score,
       count(DISTINCT word) FILTER (old_value <> new_value) AS changed_words
FROM unique_posts LEFT JOIN post_words USING (id) LEFT JOIN editions USING (word) GROUP BY id
"""
