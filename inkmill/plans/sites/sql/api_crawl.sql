WITH pages AS (
    SELECT source_id, kind, page, coalesce(json_array_length(doc, '$.data'), 0) AS entries
    FROM fetches WHERE doc IS NOT NULL AND page >= 1
        AND (kind = 'api_reviews' OR kind = 'api_recs' AND page <= 5)
    QUALIFY rank() OVER (PARTITION BY source_id, kind, page ORDER BY recency DESC) = 1
), totals AS (
    SELECT source_id, sum(entries) FILTER (kind = 'api_recs') AS recommended,
        sum(entries) FILTER (kind = 'api_reviews') AS reviewed
    FROM pages p WHERE page - 1 = (
        SELECT count(*) FROM pages e
        WHERE e.source_id = p.source_id AND e.kind = p.kind AND e.page < p.page AND e.entries >= 20
    )
    GROUP BY 1
), asked AS (
    SELECT source_id, arg_max(doc, recency) FILTER (kind = 'api_full' AND doc IS NOT NULL) AS metadata
    FROM fetches WHERE kind IN ('api_full', 'api_recs', 'api_reviews') AND source_id <> '' GROUP BY 1
)
SELECT 'mal_' || source_id AS record_key, source_id, metadata ->> '$.data.title' AS title,
    CASE WHEN metadata IS NULL THEN 'partial_error'
        WHEN len(json_keys(metadata)) > 0 OR recommended > 0 OR reviewed > 0 THEN 'ok'
        ELSE 'no_data' END AS status,
    coalesce(recommended, 0)::BIGINT AS recommendation_count, coalesce(reviewed, 0)::BIGINT AS review_count
FROM asked LEFT JOIN totals USING (source_id)
