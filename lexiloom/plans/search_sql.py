"""DuckDB reference queries for the expected output of the ``search`` jobs."""

from lexiloom.plans.common_sql import HASHTAGS
from lexiloom.plans.loading_sql import UPSERT_POST_ARCHIVE_SQL

INDEXED_POST_SEARCH_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY created DESC, id) AS rank
FROM (SELECT unnest({HASHTAGS}) AS hashtag, id, created FROM ({UPSERT_POST_ARCHIVE_SQL}))
WHERE created >= '2015-01-01'
"""

COMPOUND_POST_SEARCH_SQL = f"""
SELECT id, created, list(hashtag ORDER BY hashtag) AS hashtags, row_number() OVER (ORDER BY created DESC, id) AS rank
FROM ({INDEXED_POST_SEARCH_SQL}) WHERE hashtag IN ('plantbased', 'vegetarian', 'protein') GROUP BY id, created
"""
