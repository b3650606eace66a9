WITH credits AS (
    SELECT r.id AS creator_id, id AS manga_id, string_agg(DISTINCT r.type, ',' ORDER BY r.type DESC) AS roles
    FROM manga_docs, unnest(relationships) t(r)
    WHERE id <> '' AND r.id <> '' AND r.type IN ('author', 'artist') GROUP BY ALL
)
SELECT credits.*, _id IS NOT NULL AS stored, coalesce(data.attributes.name, 'Unknown') AS creator_name
FROM credits LEFT JOIN creators ON data.id = creator_id
