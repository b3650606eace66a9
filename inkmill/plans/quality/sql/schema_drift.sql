WITH RECURSIVE good AS (
    FROM fetches WHERE doc IS NOT NULL AND kind IN (
        'statistics', 'manga', 'chapter_feed', 'author', 'cover', 'group', 'images', 'al_batch',
        'api_full', 'api_recs', 'api_reviews'
    )
), nodes AS (
    SELECT kind, recency, fetched_at, '$' AS path, doc AS node FROM good
    UNION ALL
    SELECT kind, recency, fetched_at, path || CASE WHEN json_type(node) = 'ARRAY' THEN '[]'
        WHEN kind = 'statistics' AND path = '$.statistics' THEN '.*' ELSE '.' || name END, child
    FROM (
        SELECT *, unnest(json_keys(node)) AS name,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
), history AS (
    SELECT kind, path, CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
        count(*) AS occurrences, count(DISTINCT recency) AS responses, min(fetched_at) AS first_seen_at,
        max(fetched_at) AS last_seen_at, min(recency) = min(origin) AS is_original
    FROM nodes JOIN (SELECT kind, min(recency) AS origin FROM good GROUP BY 1) USING (kind)
    WHERE path <> '$' GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (is_original), CASE WHEN is_original THEN 'none'
    WHEN bool_or(is_original) OVER (PARTITION BY kind, path) THEN 'new_type' ELSE 'new_path' END AS drift
FROM history
