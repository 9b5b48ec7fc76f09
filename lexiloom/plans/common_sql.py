"""Shared DuckDB SQL fragments. They are deliberately simple: one window, one join, no tuning."""

WORDS = r"regexp_extract_all(lower(text), '(?:[\p{L}\p{M}](?:[''’.]\p{L})*|\p{Nd}(?:[.,]\p{Nd})*|_)+')"
HASHTAGS = r"list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1))"
STOP_WORDS = "(SELECT word FROM stop_words WHERE word IS NOT NULL)"
BING = "(SELECT DISTINCT * FROM bing)"
NRC = "(SELECT DISTINCT * FROM nrc)"
CUSTOM_STOP_PATTERN = r"'https?|rt|t\.co|amp|aber|al|el|it|th|[abcdfghimnoqtuw]'"
PHI = "(units * c - a * b) / nullif(sqrt(a::DOUBLE * (units - a) * b * (units - b)), 0)"
PEARSON = "CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

POST_CTES = f"""
unique_posts AS (SELECT DISTINCT ON (id) *, make_timestamp(epoch_us(created)) AS utc FROM posts),
post_words AS (
    SELECT id, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT id, {WORDS} AS words FROM unique_posts)
),
clean_words AS (
    FROM post_words WHERE word NOT IN {STOP_WORDS} AND NOT regexp_full_match(word, {CUSTOM_STOP_PATTERN})
),
post_scores AS (
    SELECT id, coalesce(sum(value), 0)::BIGINT AS score
    FROM unique_posts LEFT JOIN post_words USING (id) LEFT JOIN afinn USING (word) GROUP BY id
),
post_hashtags AS (SELECT id, unnest({HASHTAGS}) AS hashtag FROM unique_posts),
topic_posts AS (
    SELECT hashtag AS topic, unique_posts.* FROM unique_posts JOIN post_hashtags USING (id)
    WHERE utc >= '2015-01-01' AND hashtag IN ('plantbased', 'vegetarian', 'protein')
),
topic_words AS (SELECT topic, id, utc, pos, word FROM topic_posts JOIN clean_words USING (id)),
topic_letters AS (SELECT topic, utc, nullif(regexp_extract(word, '[a-z'']+'), '') AS word FROM topic_words),
topic_shares AS (
    SELECT topic, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
    FROM topic_letters GROUP BY topic, word
)"""

BOOK_CTES = f"""
numbered_lines AS (
    SELECT book, text, row_number() OVER reading AS linenumber,
           count(*) FILTER (regexp_matches(lower(text), '^chapter [0-9ivxlc]')) OVER reading AS chapter
    FROM book_lines WINDOW reading AS (PARTITION BY book ORDER BY line_pos)
),
book_words AS (
    SELECT book, linenumber, chapter, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT *, {WORDS} AS words FROM numbered_lines)
),
word_counts AS (
    SELECT book, word, count(*) AS n, (sum(count(*)) OVER (PARTITION BY book))::BIGINT AS total
    FROM book_words GROUP BY book, word
),
word_runs AS (
    SELECT book, word AS word1, lead(word, 1) OVER reading AS word2,
           lead(word, 2) OVER reading AS word3, lead(word, 3) OVER reading AS word4
    FROM book_words WINDOW reading AS (PARTITION BY book ORDER BY linenumber, pos)
),
clean_bigrams AS (
    FROM word_runs WHERE word2 IS NOT NULL AND word1 NOT IN {STOP_WORDS} AND word2 NOT IN {STOP_WORDS}
),
clean_quadrograms AS (
    FROM clean_bigrams WHERE word4 IS NOT NULL AND word3 NOT IN {STOP_WORDS} AND word4 NOT IN {STOP_WORDS}
)"""

LEXICON_CTES = """
method_words AS (
    SELECT 'AFINN' AS method, word, (value > 0)::INT AS positive, (value < 0)::INT AS negative, value AS score
    FROM afinn
    UNION ALL
    SELECT method, word, count(*) FILTER (sentiment = 'positive'), count(*) FILTER (sentiment = 'negative'),
           sum(CASE sentiment WHEN 'positive' THEN 1 ELSE -1 END)
    FROM (SELECT 'Bing et al.' AS method, * FROM bing UNION SELECT 'NRC', * FROM nrc)
    WHERE sentiment IN ('positive', 'negative') GROUP BY method, word
)"""

DELIVERY_CTES = """
statuses AS (SELECT delivery_id, pulled_at, try_cast(payload AS JSON) AS s FROM status_feed),
flat_statuses AS (
    SELECT delivery_id, make_timestamp(epoch_us(pulled_at)) AS pulled_at, s ->> 'id_str' AS id,
           make_timestamp(epoch_us(try_strptime((s ->> 'created_at')[5:], '%b %d %H:%M:%S %z %Y'))) AS created,
           s ->> 'text' AS text, s ->> '$.user.screen_name' AS screen_name,
           (s ->> 'retweeted_status') IS NOT NULL AS is_retweet,
           CASE WHEN json_type(s, 'retweet_count') LIKE '%BIGINT'
                THEN try_cast(s ->> 'retweet_count' AS BIGINT) END AS retweet_count,
           CASE WHEN json_type(s, 'favorite_count') LIKE '%BIGINT'
                THEN try_cast(s ->> 'favorite_count' AS BIGINT) END AS favorite_count,
           try_cast(s ->> 'favorited' AS BOOLEAN) AS favorited,
           try_cast(s ->> 'retweeted' AS BOOLEAN) AS retweeted,
           try_cast(s ->> 'truncated' AS BOOLEAN) AS truncated,
           s ->> 'in_reply_to_status_id_str' AS reply_to_sid, s ->> 'in_reply_to_screen_name' AS reply_to_sn,
           s ->> 'in_reply_to_user_id_str' AS reply_to_uid, s ->> 'source' AS status_source,
           try_cast(s ->> '$.coordinates.coordinates[0]' AS DOUBLE) AS longitude,
           try_cast(s ->> '$.coordinates.coordinates[1]' AS DOUBLE) AS latitude
    FROM statuses
),
deliveries AS (FROM flat_statuses WHERE regexp_full_match(id, '[0-9]+') AND created IS NOT NULL),
freshest AS (
    FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC, delivery_id DESC) = 1
)"""

EDITION_CTES = r"""
editions AS (
    FROM (SELECT * REPLACE (regexp_replace(content, '^\x{FEFF}', '') AS content) FROM book_files)
    WHERE book IS NOT NULL AND content <> ''
    QUALIFY row_number() OVER (PARTITION BY book ORDER BY received_at DESC, file_id DESC) = 1
)"""


def build_tf_idf_sql(source_table: str, document_col: str, term_col: str) -> str:
    """Build a subquery of ``document_col``, ``term_col``, n, tf, idf and tf_idf from one row per term occurrence."""
    return f"""(
        SELECT {document_col}, {term_col}, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY {document_col}) AS tf,
               ln(count(DISTINCT {document_col}) OVER () / count(*) OVER (PARTITION BY {term_col})) AS idf,
               tf * idf AS tf_idf
        FROM {source_table} GROUP BY {document_col}, {term_col}
    )"""
