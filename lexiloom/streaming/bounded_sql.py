"""DuckDB reference SQL for the result of the ``bounded`` stream after all input is processed."""

from lexiloom.plans.common_sql import POST_CTES

STREAM_BOUNDED_PULL_SQL = f"""
WITH {POST_CTES},
pulls AS (
    SELECT topic, id, make_timestamp(epoch_us(posts.pulled_at))::DATE AS day, count(*) AS copies,
           epoch_us(posts.pulled_at) - epoch_us(posts.created) > 168 * 3600 * 1e6 AS late
    FROM topic_posts JOIN posts USING (id) GROUP BY ALL
),
vocabulary AS (
    SELECT topic, day, count(*) AS tokens, count(DISTINCT word) AS words
    FROM pulls JOIN clean_words USING (id) WHERE NOT late GROUP BY ALL
)
SELECT topic, day, count(*) FILTER (NOT late) AS posts, coalesce(max(tokens), 0) AS tokens,
       coalesce(max(words), 0) AS words, coalesce(sum(copies) FILTER (late), 0)::BIGINT AS late_rows
FROM pulls LEFT JOIN vocabulary USING (topic, day) GROUP BY topic, day
"""
