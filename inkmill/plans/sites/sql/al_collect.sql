WITH listed AS (
    SELECT fetch_id, place, m ->> 'id' AS id, false AS failed,
        [coalesce(nullif(json_extract_string(n, '$.summary'), ''), json_extract_string(n, '$.body'))
            FOR n IN json_extract(m, '$.reviews.nodes[*]')] AS texts,
        m ->> '$.recommendations.edges[*].node.mediaRecommendation.id' AS ids
    FROM fetches, unnest(json_extract(doc, '$.data.Page.media[*]')) WITH ORDINALITY AS media(m, place)
    WHERE kind = 'al_batch' AND id IS NOT NULL
    UNION ALL
    SELECT fetch_id, place, id, true, [], []
    FROM fetches, unnest(split(source_id, ',')) WITH ORDINALITY AS asked(id, place)
    WHERE kind = 'al_batch' AND doc IS NULL AND id <> ''
), kept AS (
    SELECT * REPLACE ([t FOR t IN texts IF t <> ''] AS texts, [i FOR i IN ids IF i IS NOT NULL] AS ids)
    FROM listed
)
SELECT fetch_id, (rank() OVER (PARTITION BY fetch_id ORDER BY place))::INT AS position,
    'al_' || id AS record_key,
    CASE WHEN failed THEN 'error' WHEN len(texts) + len(ids) > 0 THEN 'ok' ELSE 'no_reviews' END AS status,
    len(texts) AS review_count, len(ids) AS recommendation_count,
    coalesce(array_to_string(texts, chr(10)), '') AS review_texts,
    coalesce(array_to_string(ids, ','), '') AS recommended_ids
FROM kept
