"""DuckDB reference queries for the exact (non-approximate) jobs in ``audience``."""

from lexiloom.plans.common_sql import POST_CTES

TOPIC_OVERLAP_SQL = f"""
WITH {POST_CTES},
by_post AS (SELECT list(topic) AS topics FROM topic_posts GROUP BY id),
by_author AS (SELECT list(DISTINCT topic) AS topics FROM topic_posts WHERE screen_name IS NOT NULL GROUP BY screen_name)
SELECT topic1, topic2,
       (SELECT count(*) FROM by_post WHERE list_has_all(topics, [topic1, topic2])) AS shared_posts,
       (SELECT count(*) FROM by_author WHERE list_contains(topics, topic1)) AS authors1,
       (SELECT count(*) FROM by_author WHERE list_contains(topics, topic2)) AS authors2,
       (SELECT count(*) FROM by_author WHERE list_has_all(topics, [topic1, topic2])) AS shared_authors,
       (SELECT avg(list_has_all(topics, [topic1, topic2])::INT) FROM by_author
        WHERE list_has_any(topics, [topic1, topic2])) AS jaccard
FROM (VALUES ('plantbased', 'protein'), ('plantbased', 'vegetarian'), ('protein', 'vegetarian')) pairs(topic1, topic2)
"""

AUTHOR_PROFILES_SQL = f"""
WITH {POST_CTES},
memberships AS (
    SELECT screen_name, count(*) FILTER (topic = 'plantbased') AS plantbased,
           count(*) FILTER (topic = 'vegetarian') AS vegetarian, count(*) FILTER (topic = 'protein') AS protein
    FROM topic_posts GROUP BY screen_name
),
scores AS (
    SELECT screen_name, count(*) AS posts, avg(score) AS mean_score
    FROM (SELECT DISTINCT screen_name, id FROM topic_posts) JOIN post_scores USING (id) GROUP BY screen_name
)
SELECT screen_name, posts, plantbased, vegetarian, protein,
       CASE greatest(plantbased, protein, vegetarian)
            WHEN plantbased THEN 'plantbased' WHEN protein THEN 'protein' ELSE 'vegetarian' END AS main_topic,
       mean_score
FROM memberships JOIN scores USING (screen_name)
"""

CLASSIFY_NEW_AUTHORS_SQL = f"""
WITH {POST_CTES},
counts AS (
    SELECT topic, word, count(*) AS n FROM topic_words
    WHERE word NOT IN ('plantbased', 'vegetarian', 'protein') GROUP BY ALL
),
priors AS (SELECT topic, ln(count(*)) AS log_prior FROM topic_posts GROUP BY topic),
likelihoods AS (
    SELECT topic, word, ln((coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY topic)) AS log_p
    FROM (SELECT word, unnest((SELECT list(topic) FROM priors)) AS topic FROM (SELECT DISTINCT word FROM counts))
    LEFT JOIN counts USING (topic, word)
),
candidates AS (
    SELECT screen_name, id, unnest((SELECT list(topic) FROM priors)) AS topic
    FROM unique_posts ANTI JOIN topic_posts USING (screen_name) WHERE screen_name IS NOT NULL
),
scores AS (
    SELECT screen_name, topic, count(log_p) AS evidence, log_prior + coalesce(sum(log_p), 0) AS score
    FROM candidates JOIN priors USING (topic)
    LEFT JOIN post_words USING (id) LEFT JOIN likelihoods USING (topic, word)
    GROUP BY screen_name, topic, log_prior
),
posteriors AS (
    SELECT screen_name, topic, odds / sum(odds) OVER (PARTITION BY screen_name) AS probability, evidence
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY screen_name)) AS odds FROM scores)
)
FROM posteriors
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY round(probability, 9) DESC, topic) = 1
"""

MESSAGE_RESPONSE_SQL = f"""
WITH {POST_CTES}
SELECT topic, word, count(*) AS messages, avg(retweet_count) AS mean_retweets, avg(favorite_count) AS mean_favorites,
       avg(coalesce(replies, 0)) AS mean_replies
FROM topic_posts JOIN (SELECT DISTINCT id, word FROM clean_words) USING (id)
LEFT JOIN (SELECT reply_to_sid AS id, count(*) AS replies FROM unique_posts GROUP BY 1) USING (id)
WHERE NOT is_retweet GROUP BY topic, word
"""

# Covers only the audience study columns that are independent of author segmentation.
AUDIENCE_ACTIVITY_SQL = f"""
WITH {POST_CTES},
originals AS (FROM topic_posts WHERE NOT is_retweet AND screen_name IS NOT NULL),
authors AS (
    SELECT screen_name, count(*) AS tokens
    FROM (SELECT DISTINCT id, screen_name FROM originals) JOIN post_words USING (id)
    WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
      AND word NOT IN ('http', 'https', 'rt', 'amp', 'gt', 'plantbased', 'vegetarian', 'protein')
    GROUP BY screen_name
)
SELECT screen_name, topic, tokens, count(*) AS posts, sum(score)::BIGINT AS score
FROM originals JOIN post_scores USING (id) JOIN authors USING (screen_name) GROUP BY ALL
"""
