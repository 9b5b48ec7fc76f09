"""DuckDB reference queries for the expected output of the ``topic_sentiment`` jobs."""

from lexiloom.plans.common_sql import BING, LEXICON_CTES, NRC, POST_CTES

TOPIC_LEXICON_COMPARISON_SQL = f"""
WITH {POST_CTES}, {LEXICON_CTES}
SELECT topic, method, count(score) AS matched, coalesce(count(score) / nullif(count(word), 0), 0) AS coverage,
       coalesce(sum(positive), 0)::BIGINT AS positive, coalesce(sum(negative), 0)::BIGINT AS negative,
       coalesce(sum(score), 0)::BIGINT AS sentiment
FROM (SELECT topic, id, unnest(['AFINN', 'Bing et al.', 'NRC']) AS method FROM topic_posts)
LEFT JOIN post_words USING (id) LEFT JOIN method_words USING (method, word) GROUP BY topic, method
"""

TOPIC_WORD_CONTRIBUTION_SQL = f"""
WITH {POST_CTES}
SELECT *, (row_number() OVER (PARTITION BY topic ORDER BY abs(contribution) DESC, n DESC, word))::INT AS rank
FROM (
    SELECT topic, word, count(*) AS n, value, n * value AS contribution
    FROM topic_posts JOIN post_words USING (id) JOIN afinn USING (word) GROUP BY topic, word, value
) QUALIFY rank <= 20
"""

TOPIC_EMOTION_PROFILE_SQL = f"""
WITH {POST_CTES},
cells AS (
    SELECT topic,
           unnest(['anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust']) AS emotion
    FROM (SELECT DISTINCT topic FROM topic_posts)
),
hits AS (SELECT topic, id, sentiment AS emotion FROM topic_posts JOIN post_words USING (id) JOIN {NRC} USING (word))
SELECT topic, emotion, count(id) AS n, count(DISTINCT id) AS posts,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY topic), 0) AS share
FROM cells LEFT JOIN hits USING (topic, emotion) GROUP BY topic, emotion
"""

TOPIC_SENTIMENT_TIMELINE_SQL = f"""
WITH {POST_CTES}
SELECT *, sum(sentiment) OVER week / sum(posts) OVER week AS mean_7d
FROM (
    SELECT topic, utc::DATE AS day, count(*) AS posts, sum(score)::BIGINT AS sentiment
    FROM topic_posts JOIN post_scores USING (id) GROUP BY ALL
) WINDOW week AS (PARTITION BY topic ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

TOPIC_NEGATED_WORDS_SQL = f"""
WITH {POST_CTES},
pairs AS (SELECT id, lag(word) OVER (PARTITION BY id ORDER BY pos) AS word1, word AS word2 FROM post_words)
SELECT topic, word1, word2, value, count(*) AS n, n * value AS contribution
FROM topic_posts JOIN pairs USING (id) JOIN afinn ON word = word2
WHERE word1 IN ('no', 'never', 'without', 'not') GROUP BY topic, word1, word2, value
"""

TOPIC_WORD_SENTIMENT_SQL = f"""
WITH {POST_CTES}
SELECT topic, word, count(*) AS posts, avg(score) AS mean_score
FROM (SELECT DISTINCT topic, id, word FROM topic_words ANTI JOIN afinn USING (word)) JOIN post_scores USING (id)
GROUP BY topic, word HAVING count(*) >= 10
"""

TOPIC_POLARITY_WORDS_SQL = f"""
WITH {POST_CTES},
ranked AS (
    SELECT topic, sentiment, word, count(*) AS n,
           (rank() OVER (PARTITION BY topic, sentiment ORDER BY n DESC))::INT AS rank
    FROM topic_posts JOIN post_words USING (id) JOIN {BING} USING (word) GROUP BY topic, sentiment, word
),
levels AS (
    SELECT topic, sentiment, word, (dense_rank() OVER (PARTITION BY topic ORDER BY n, word))::INT AS level
    FROM ranked WHERE rank <= 10
)
FROM ranked LEFT JOIN levels USING (topic, sentiment, word)
"""

TOPIC_COMPARISON_CLOUD_SQL = f"""
WITH matches AS (SELECT topic, sentiment, word, n FROM ({TOPIC_POLARITY_WORDS_SQL}) JOIN {NRC} USING (word, sentiment)),
rates AS (SELECT *, n / sum(n) OVER (PARTITION BY topic, sentiment) AS rate FROM matches),
deviations AS (
    SELECT topic, word, sentiment, coalesce(rate, 0) - avg(coalesce(rate, 0)) OVER (PARTITION BY topic, word) AS weight
    FROM (SELECT DISTINCT topic, word FROM matches) JOIN (SELECT DISTINCT topic, sentiment FROM matches) USING (topic)
    LEFT JOIN rates USING (topic, word, sentiment)
),
strongest AS (
    FROM deviations QUALIFY row_number() OVER (PARTITION BY topic, word ORDER BY round(weight, 9) DESC, sentiment) = 1
)
SELECT *, (row_number() OVER (PARTITION BY topic ORDER BY round(weight, 9) DESC, word))::INT AS rank
FROM strongest QUALIFY rank <= 100
"""
