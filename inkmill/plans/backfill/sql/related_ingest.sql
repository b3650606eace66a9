WITH documents AS (
    SELECT _id AS manga_id, 'stored' AS origin, NULL::BIGINT AS fetch_id, error,
        [r.type FOR r IN relationships] AS kinds
    FROM related_docs
    UNION ALL
    SELECT source_id, if(http_code = 404, 'marker', 'fetched'), fetch_id,
        if(http_code = 404, '404 - Manga not found', NULL),
        [json_extract_string(r, '$.type') FOR r IN json_extract(doc, '$.data.relationships[*]')]
    FROM fetches ANTI JOIN related_docs ON _id = source_id
    WHERE kind = 'manga' AND source_id <> '' AND (doc IS NOT NULL OR http_code = 404)
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY recency) = 1
)
SELECT * EXCLUDE (kinds), coalesce(len(kinds), 0) AS relationship_count,
    coalesce(len([k FOR k IN kinds IF k = 'manga']), 0) AS manga_links
FROM documents
