SELECT _id AS record_key, record_id, source, status, fetched_at, source_url, a.main['title'] AS title,
    len(reviews) AS review_count, len(recommendations) AS recommendation_count,
    CASE WHEN fetched_at < '2025-08-01' THEN 'kept'
        WHEN min(fetched_at) OVER (PARTITION BY _id) < '2025-08-01' THEN 'replaced'
        ELSE 'inserted' END AS change
FROM attempts a QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1
