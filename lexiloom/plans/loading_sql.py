"""DuckDB reference queries for the jobs in ``loading``."""

from lexiloom.plans.common_sql import DELIVERY_CTES, EDITION_CTES, POST_CTES

FLATTEN_POSTS_SQL = f"WITH {DELIVERY_CTES} FROM deliveries"

_JSON_VALUE_CTES = """
fields AS (
    SELECT delivery_id, make_timestamp(epoch_us(pulled_at)) AS utc, '$' AS path, try_cast(payload AS JSON) AS content
    FROM status_feed
    UNION ALL
    SELECT delivery_id, utc, fields.path || if(json_type(content) = 'ARRAY', '[]', '.' || member.key),
           coalesce(member.value, 'null')
    FROM fields, json_each(content) member WHERE json_type(content) IN ('OBJECT', 'ARRAY')
),
typed_values AS (
    SELECT delivery_id, utc, path,
           CASE WHEN content IS NULL THEN 'invalid' WHEN json_type(content) = 'VARCHAR' THEN 'string'
                WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(content)) END AS type
    FROM fields
)"""

STATUS_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE {_JSON_VALUE_CTES}
SELECT path, type,
       count(*) AS occurrences, count(DISTINCT delivery_id) AS deliveries, min(utc) AS first_seen, max(utc) AS last_seen
FROM typed_values GROUP BY ALL
"""

STATUS_FIELD_DRIFT_SQL = f"""
WITH RECURSIVE {_JSON_VALUE_CTES},
daily AS (SELECT path, type, utc::DATE AS day, count(DISTINCT delivery_id)::DOUBLE AS n FROM typed_values GROUP BY ALL),
parted AS (
    SELECT path, type, changed_on, sum(if(day < changed_on, n, 0)) AS a, sum(if(day < changed_on, 0, n)) AS b
    FROM daily, (SELECT DISTINCT day AS changed_on FROM daily) GROUP BY ALL
),
sizes AS (SELECT changed_on, sum(a) AS early, sum(b) AS late FROM parted WHERE path = '$' GROUP BY ALL),
judged AS (
    SELECT path, type, changed_on, a / early AS share_before, b / late AS share_after,
           2 * list_sum(list_transform(
               [[a, early, a + b], [early - a, early, early + late - a - b],
                [b, late, a + b], [late - b, late, early + late - a - b]],
               lambda cell: if(cell[1] > 0, cell[1] * ln(cell[1] * (early + late) / (cell[2] * cell[3])), 0)
           )) AS evidence
    FROM parted JOIN sizes USING (changed_on) WHERE early > 0
)
SELECT *, evidence >= 30 AS drifted FROM judged
QUALIFY row_number() OVER (PARTITION BY path, type ORDER BY round(evidence, 9) DESC, changed_on) = 1
"""

UPSERT_POST_ARCHIVE_SQL = f"""
WITH {POST_CTES}, {DELIVERY_CTES},
versions AS (
    SELECT * REPLACE (utc AS created, make_timestamp(epoch_us(pulled_at)) AS pulled_at) FROM unique_posts
    UNION ALL BY NAME FROM deliveries
)
SELECT id, created, text, screen_name, retweet_count, favorite_count, pulled_at,
       CASE WHEN id NOT IN (SELECT id FROM posts) THEN 'inserted'
            WHEN delivery_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC, delivery_id DESC NULLS LAST) = 1
"""

EXPORT_TOPIC_POSTS_SQL = f"""
WITH {POST_CTES}
SELECT unnest(['parquet', 'csv', 'json']) AS format, topic, id, utc AS created, screen_name, text
FROM topic_posts
"""

SCAN_LINES_SQL = rf"""
WITH {EDITION_CTES}
SELECT book, generate_subscripts(lines, 1) AS linenumber, file_id, unnest(lines) AS text
FROM (
    SELECT *, regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r') AS lines
    FROM editions
)
"""

LOAD_LEXICONS_SQL = """
WITH entries AS (
    SELECT lexicon, line_no, trim(fields[1], ' ') AS word, trim(fields[2], ' ') AS entry
    FROM (SELECT *, string_split(lower(line), ',') AS fields FROM lexicon_files)
    WHERE len(fields) = 2 AND word <> ''
)
SELECT lexicon, word, NULL::VARCHAR AS sentiment, arg_max(entry, line_no)::INT AS value
FROM entries WHERE lexicon = 'afinn' AND regexp_full_match(entry, '-?[0-5]') GROUP BY lexicon, word
UNION
SELECT lexicon, word, entry, NULL FROM entries
WHERE lexicon IN ('bing', 'nrc') AND entry IN ('positive', 'negative')
   OR lexicon = 'nrc'
      AND entry IN ('anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust')
"""
