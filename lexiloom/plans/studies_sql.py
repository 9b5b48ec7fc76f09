"""DuckDB reference queries for the expected output of the ``studies`` jobs."""

from lexiloom.plans.common_sql import (
    BOOK_CTES,
    DELIVERY_CTES,
    PEARSON,
    POST_CTES,
    build_tf_idf_sql,
)

HASHTAG_STUDY_SQL = f"""
WITH {DELIVERY_CTES}, posts AS (FROM freshest), {POST_CTES},
sizes AS (SELECT topic, count(*) AS posts FROM topic_posts GROUP BY topic),
vocabularies AS (SELECT topic, sum(n)::BIGINT AS tokens, count(*) AS words FROM topic_shares GROUP BY topic),
paired AS (
    SELECT own.topic, own.n AS x, base.n AS y
    FROM topic_shares own JOIN topic_shares base ON own.word IS NOT DISTINCT FROM base.word
    WHERE base.topic = 'plantbased'
)
SELECT topic, posts, coalesce(tokens, 0) AS tokens, coalesce(words, 0) AS words, r
FROM sizes LEFT JOIN vocabularies USING (topic)
LEFT JOIN (SELECT topic, {PEARSON} AS r FROM paired GROUP BY topic) USING (topic)
"""

CORPUS_STUDY_SQL = f"""
WITH {BOOK_CTES},
outlines AS (SELECT book, count(*) AS lines, max(chapter) AS chapters FROM numbered_lines GROUP BY book),
vocabularies AS (
    SELECT book, sum(n)::BIGINT AS tokens, count(*) AS words, sum(n * value)::BIGINT AS score,
           first(word ORDER BY round(tf_idf, 9) DESC, word) AS top_word
    FROM {build_tf_idf_sql("book_words", "book", "word")} LEFT JOIN afinn USING (word) GROUP BY book
),
pairs AS (SELECT book, count(*) AS n FROM clean_bigrams GROUP BY book)
SELECT book, lines, chapters, coalesce(tokens, 0) AS tokens, coalesce(words, 0) AS words,
       coalesce(pairs.n, 0) AS clean_bigrams, coalesce(score, 0) AS score, top_word
FROM outlines LEFT JOIN vocabularies USING (book) LEFT JOIN pairs USING (book)
"""

COMMUNITY_STUDY_SQL = f"""
WITH {POST_CTES},
pairs (topic1, topic2) AS (VALUES ('plantbased', 'protein'), ('plantbased', 'vegetarian'), ('protein', 'vegetarian')),
shared_words AS (
    SELECT one.topic AS topic1, other.topic AS topic2, one.share AS x, other.share AS y
    FROM topic_shares one JOIN topic_shares other ON one.word IS NOT DISTINCT FROM other.word
)
SELECT topic1, topic2, (SELECT count(*) FROM topic_words WHERE topic = topic1) AS tokens1,
       (SELECT count(*) FROM topic_words WHERE topic = topic2) AS tokens2,
       count(x) AS shared, coalesce(sum(least(x, y)), 0) AS overlap, {PEARSON} AS r
FROM pairs LEFT JOIN shared_words USING (topic1, topic2) GROUP BY topic1, topic2
"""
