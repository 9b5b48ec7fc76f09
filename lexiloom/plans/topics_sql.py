"""DuckDB reference queries for the expected output of the ``topics`` jobs.

``topic_correlation`` has no reference query because DuckDB does not provide a t-distribution.
"""

from lexiloom.plans.common_sql import PEARSON, PHI, POST_CTES, STOP_WORDS

SEARCH_POSTS_SQL = f"""
WITH {POST_CTES}
SELECT topic, id, (row_number() OVER (PARTITION BY topic ORDER BY utc DESC, id))::INT AS rank,
       utc AS created, screen_name, text
FROM topic_posts QUALIFY rank <= 1000
"""

TIDY_POSTS_SQL = f"WITH {POST_CTES} SELECT topic, id, pos, word FROM topic_words"

TOPIC_WORD_PROPORTIONS_SQL = f"""
WITH {POST_CTES}
SELECT compared AS topic, word, max(share) FILTER (owner = compared) AS proportion,
       max(share) FILTER (owner = 'plantbased') AS baseline
FROM (SELECT topic AS owner, word, share, unnest(['vegetarian', 'protein']) AS compared FROM topic_shares)
GROUP BY compared, word
"""

TOPIC_DIVERGENCE_SQL = f"""
SELECT *, abs(proportion - baseline) AS abs_diff, log10(proportion) AS log_x, log10(baseline) AS log_y
FROM ({TOPIC_WORD_PROPORTIONS_SQL}) WHERE proportion IS NOT NULL AND baseline IS NOT NULL
"""

TOPIC_CORRELATION_BY_MONTH_SQL = f"""
WITH {POST_CTES},
shares AS (
    SELECT month, topic, word, count(*) / sum(count(*)) OVER (PARTITION BY month, topic) AS share
    FROM (SELECT *, date_trunc('month', utc)::DATE AS month FROM topic_letters) GROUP BY month, topic, word
),
paired AS (
    SELECT own.month, own.topic, CASE WHEN base.share IS NOT NULL THEN own.share END AS x, base.share AS y
    FROM shares own LEFT JOIN (FROM shares WHERE topic = 'plantbased') base
        ON own.month = base.month AND own.word IS NOT DISTINCT FROM base.word
    WHERE own.topic <> 'plantbased'
)
SELECT month, topic, count(x) AS n, round({PEARSON}, 9) AS r FROM paired GROUP BY month, topic
"""

TOPIC_WORD_CLOUD_SQL = f"""
WITH {POST_CTES}
SELECT topic, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, word))::INT AS rank
FROM topic_words GROUP BY topic, word QUALIFY rank <= 100
"""

TOPIC_DTM_SQL = f"WITH {POST_CTES} SELECT topic, id, word, count(*) AS n FROM topic_words GROUP BY ALL"

CAST_DTM_SQL = f"""
SELECT topic, id, size, list(index ORDER BY index) AS indices, list(n ORDER BY index) AS counts
FROM (
    SELECT *, (dense_rank() OVER (PARTITION BY topic ORDER BY word) - 1)::INT AS index,
           (count(DISTINCT word) OVER (PARTITION BY topic))::INT AS size
    FROM ({TOPIC_DTM_SQL})
) GROUP BY topic, id, size
"""

POST_TF_IDF_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY topic, id) AS tf,
       ln(count(DISTINCT id) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic, word)) AS idf,
       tf * idf AS tf_idf
FROM ({TOPIC_DTM_SQL})
"""

TOPIC_BIGRAM_NETWORK_SQL = f"""
WITH {POST_CTES}
SELECT x.topic, x.word AS src, y.word AS dst, count(*) AS n
FROM topic_words x JOIN topic_words y ON x.topic = y.topic AND x.id = y.id AND x.pos + 1 = y.pos
GROUP BY ALL HAVING n > 3
"""

TOPIC_WORD_CORRELATIONS_SQL = f"""
WITH kept AS (FROM ({TOPIC_DTM_SQL}) QUALIFY sum(n) OVER (PARTITION BY topic, word) >= 10),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY topic, word) AS holders,
           count(DISTINCT id) OVER (PARTITION BY topic) AS units
    FROM kept
),
pairs AS (
    SELECT x.topic, x.word AS item1, y.word AS item2, x.holders AS a, y.holders AS b, x.units, count(*) AS c
    FROM counted x JOIN counted y ON x.topic = y.topic AND x.id = y.id AND x.word < y.word GROUP BY ALL
)
SELECT topic, item1, item2, c AS posts, {PHI} AS correlation FROM pairs WHERE round(correlation, 9) > 0.15
"""

PERIOD_STUDY_SQL = f"""
WITH {POST_CTES},
counts AS (
    SELECT topic, nullif(regexp_extract(word, '[a-z'']+'), '') AS word,
           count(*) FILTER (utc < '2019-01-01') AS n_earlier, count(*) FILTER (utc >= '2019-01-01') AS n_later
    FROM topic_posts JOIN post_words USING (id)
    WHERE utc < '2020-01-01' AND word NOT IN {STOP_WORDS}
      AND word NOT IN ('http', 'https', 'rt', 'amp', 'gt', 'plantbased', 'vegetarian', 'protein')
    GROUP BY 1, 2
)
SELECT *, nullif(n_earlier, 0) / sum(n_earlier) OVER (PARTITION BY topic) AS share_earlier,
       nullif(n_later, 0) / sum(n_later) OVER (PARTITION BY topic) AS share_later,
       coalesce(share_later, 0) - coalesce(share_earlier, 0) AS shift
FROM counts
"""
