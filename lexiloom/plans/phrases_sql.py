"""DuckDB reference queries for the exact (non-approximate) jobs in ``phrases``."""

from lexiloom.plans.common_sql import BOOK_CTES, build_tf_idf_sql

BIGRAM_COUNTS_RAW_SQL = f"""
WITH {BOOK_CTES}
SELECT word1 || ' ' || word2 AS bigram, count(*) AS n FROM word_runs WHERE word2 IS NOT NULL GROUP BY ALL
"""

BIGRAM_COUNTS_SQL = f"WITH {BOOK_CTES} SELECT word1, word2, count(*) AS n FROM clean_bigrams GROUP BY ALL"

QUADROGRAMS_SQL = f"WITH {BOOK_CTES} FROM clean_quadrograms"

BIGRAM_TF_IDF_SQL = f"""
WITH {BOOK_CTES}, occurrences AS (SELECT book, concat_ws(' ', word1, word2) AS bigram FROM clean_bigrams)
FROM {build_tf_idf_sql("occurrences", "book", "bigram")}
"""

QUADROGRAM_TF_IDF_SQL = f"""
WITH {BOOK_CTES},
occurrences AS (SELECT book, concat_ws(' ', word1, word2, word3, word4) AS quadrogram FROM clean_quadrograms)
FROM {build_tf_idf_sql("occurrences", "book", "quadrogram")}
"""
