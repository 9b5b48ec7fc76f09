"""DuckDB reference queries for the jobs in ``keywords``."""

from lexiloom.plans.common_sql import BOOK_CTES, EDITION_CTES, WORDS, build_tf_idf_sql

WORD_TF_IDF_SQL = (
    f"WITH {BOOK_CTES} FROM {build_tf_idf_sql('book_words', 'book', 'word')}"
)

BUCKETED_TERM_FREQUENCY_SQL = f"WITH {BOOK_CTES} FROM word_counts"

BUCKETED_TF_IDF_SQL = WORD_TF_IDF_SQL

TOP_TF_IDF_SQL = f"""
WITH leaders AS (
    FROM ({WORD_TF_IDF_SQL}) QUALIFY rank() OVER (PARTITION BY book ORDER BY round(tf_idf, 9) DESC) <= 15
)
SELECT book, word, n, tf_idf, (dense_rank() OVER (ORDER BY best, word))::INT AS level
FROM (SELECT *, max(round(tf_idf, 9)) OVER (PARTITION BY word) AS best FROM leaders)
"""

SORT_DESC_SQL = f"""
SELECT book, word, tf_idf, row_number() OVER (ORDER BY round(tf_idf, 9) DESC, book, word) AS position
FROM ({WORD_TF_IDF_SQL})
"""

REFRESH_TF_IDF_SQL = f"""
WITH {EDITION_CTES},
texts AS (
    SELECT book, text FROM book_lines ANTI JOIN editions USING (book) UNION ALL SELECT book, content FROM editions
),
occurrences AS (SELECT book, unnest({WORDS}) AS word FROM texts)
FROM {build_tf_idf_sql("occurrences", "book", "word")}
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH occurrences AS (SELECT doc_id, unnest({WORDS}) AS word FROM documents)
SELECT doc_id, word, n, tf_idf FROM {build_tf_idf_sql("occurrences", "doc_id", "word")}
QUALIFY rank() OVER (PARTITION BY doc_id ORDER BY round(tf_idf, 9) DESC) <= 15
"""
