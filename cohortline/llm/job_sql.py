"""DuckDB reference queries that independently validate the jobs with exact results."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

URL_VERDICTS = r"""
WITH rules (host, path, verdict) AS (
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
),
urls AS (
    SELECT row_number() OVER () AS row_no,
           page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

# Covers the columns of ``language_model_scores`` that do not depend on the neural network. Requires
# a ``folds`` table with ``doc_id`` and ``held_out``, because DuckDB has no CRC-32 function.
TOKEN_COUNT_SCORES = r"""
WITH lowered AS (
    SELECT doc_id, held_out,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
),
tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM lowered
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1)
                 / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Brute force: evaluates every document under every filter order, without coalitions or potentials.
FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 200 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text)
                       THEN 'C' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
orders AS (
    WITH RECURSIVE grown (filter_order, letter) AS (
        SELECT '', unnest(['A', 'B', 'C', 'D', 'E'])
        UNION ALL
        SELECT filter_order || letter, unnest(['A', 'B', 'C', 'D', 'E'])
        FROM grown WHERE NOT contains(filter_order, letter)
    )
    SELECT list(DISTINCT filter_order) AS every FROM grown WHERE length(filter_order) = 5
),
ordered AS (SELECT *, unnest((SELECT every FROM orders)) AS filter_order FROM judged),
stepped AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS step,
           coalesce(list_filter([1, 2, 3, 4, 5], lambda n: contains(failed, filter_order[n]))[1], 6)
               AS removed_at
    FROM ordered
),
counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, filter_order[step]))
               AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (removed_at = step AND good) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
    FROM stepped
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
"""
