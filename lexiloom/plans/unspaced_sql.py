"""DuckDB reference queries for the ``unspaced`` jobs that can be expressed in SQL."""

from lexiloom.plans.common_sql import POST_CTES

LEARN_VOCABULARY_SQL = (
    f"WITH {POST_CTES} SELECT word, count(*) AS n FROM post_words GROUP BY word"
)
