-- arg_max skips null values.
SELECT _id AS record_key, arg_max(record_id, recency) AS record_id, arg_max(source, recency) AS source,
    arg_max(source_id, recency) AS source_id, arg_max(source_url, recency) AS source_url,
    arg_max(status, recency) AS status, max(fetched_at) AS fetched_at,
    arg_max(a.main, recency)['title'] AS title, arg_max(errors, recency)['metadata'] AS metadata_error,
    len(arg_max(reviews, recency)) AS review_count,
    len(arg_max(recommendations, recency)) AS recommendation_count
FROM attempts a GROUP BY _id
