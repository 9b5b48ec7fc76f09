"""DuckDB reference queries for the parts of the corpus job results that can be expressed in SQL."""

EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
    FROM documents
)
WINDOW copies AS (PARTITION BY normal)
"""

SITE_RULE_VERDICTS_SQL = """
WITH rules (verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BASE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading AS two,
           two || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
places AS (
    SELECT doc_id, place, CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
                               WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""
