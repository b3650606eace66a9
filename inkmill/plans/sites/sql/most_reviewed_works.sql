SELECT source, (rank() OVER (PARTITION BY source ORDER BY review_count DESC, _id))::INT AS position,
    _id AS record_key, r.main['title'] AS title, review_count
FROM (FROM attempts WHERE status = 'ok' QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1) r
WHERE review_count > 0 QUALIFY position <= 5
