"""DuckDB reference queries for the exact (non-approximate) jobs in ``networks``."""

from lexiloom.plans.phrases_sql import BIGRAM_COUNTS_SQL

BIGRAM_NETWORK_SQL = (
    f"SELECT word1 AS src, word2 AS dst, n FROM ({BIGRAM_COUNTS_SQL}) WHERE n > 20"
)

GRAPH_VERTICES_SQL = f"""
WITH edges AS ({BIGRAM_NETWORK_SQL}),
leaving AS (SELECT src AS name, count(*) AS degree, sum(n)::BIGINT AS weight FROM edges GROUP BY src),
entering AS (SELECT dst AS name, count(*) AS degree, sum(n)::BIGINT AS weight FROM edges GROUP BY dst)
SELECT name, coalesce(leaving.degree, 0) AS out_degree, coalesce(entering.degree, 0) AS in_degree,
       coalesce(leaving.weight, 0) AS out_weight, coalesce(entering.weight, 0) AS in_weight
FROM leaving FULL JOIN entering USING (name)
"""

BIGRAM_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS ({BIGRAM_NETWORK_SQL}),
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reached(word, origin) AS (
    SELECT src, src FROM links
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = word WHERE origin < dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS size
FROM (SELECT word, min(origin) AS component FROM reached GROUP BY word)
"""
