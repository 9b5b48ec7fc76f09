"""DuckDB reference SQL for the output of the ``index`` stream after all input is processed."""

from lexiloom.plans.search_sql import INDEXED_POST_SEARCH_SQL

STREAM_POST_INDEX_SQL = f"SELECT hashtag, id, created FROM ({INDEXED_POST_SEARCH_SQL})"
