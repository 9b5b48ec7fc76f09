"""DuckDB reference SQL for the output of the ``posts`` streams after all input is processed."""

from lexiloom.plans.common_sql import BING, DELIVERY_CTES, POST_CTES
from lexiloom.plans.studies_sql import COMMUNITY_STUDY_SQL

STREAM_TIDY_POSTS_SQL = (
    f"WITH {POST_CTES} SELECT topic, id, utc AS created, pos, word FROM topic_words"
)

STREAM_COMMUNITY_STUDY_SQL = COMMUNITY_STUDY_SQL

STREAM_TOPIC_WORD_SHARES_SQL = (
    f"WITH {POST_CTES} SELECT topic, word, n, share AS proportion FROM topic_shares"
)

STREAM_SENTIMENT_WINDOWS_SQL = f"""
WITH {POST_CTES}
SELECT topic, date_trunc('hour', utc) AS window_start, count(DISTINCT id) AS posts,
       count(*) FILTER (bing.sentiment = 'positive') AS positive,
       count(*) FILTER (bing.sentiment = 'negative') AS negative, positive - negative AS sentiment
FROM topic_posts LEFT JOIN post_words USING (id) LEFT JOIN {BING} bing USING (word) GROUP BY topic, window_start
"""

STREAM_POST_UPSERTS_SQL = f"""
WITH {DELIVERY_CTES}
SELECT id, created, text, screen_name, retweet_count, favorite_count, pulled_at, delivery_id FROM freshest
"""
