"""DuckDB reference query for the exactly reproducible part of the ``word_weights`` job's output."""

from lexiloom.plans.common_sql import CUSTOM_STOP_PATTERN, POST_CTES, STOP_WORDS, WORDS

POST_VECTOR_CELLS_SQL = rf"""
WITH {POST_CTES},
examples AS (
    SELECT id, list_sort(list(topic)) AS topics, regexp_replace(lower(text), '#[\p{{L}}\p{{N}}_]+', ' ', 'g') AS text
    FROM topic_posts GROUP BY id, topic_posts.text
)
SELECT id, topics, word, count(*) AS n FROM (SELECT id, topics, unnest({WORDS}) AS word FROM examples)
WHERE word NOT IN {STOP_WORDS} AND NOT regexp_full_match(word, {CUSTOM_STOP_PATTERN}) GROUP BY ALL
"""
