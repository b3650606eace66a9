SELECT _id AS record_key, record_id, source, source_id, status, fetched_at, a.main['title'] AS title,
    review_count, recommendation_count
FROM attempts a WHERE source IN ('mal', 'al', 'mu', 'ap') AND status IN ('ok', 'no_reviews')
QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency) = 1
