SELECT _id AS doc_id, id AS manga_id, read_time(attributes.createdAt) AS created_at,
    CASE WHEN created_at < '2020-01-01' THEN 1 WHEN created_at < '2023-01-01' THEN 2 ELSE 3 END AS run,
    (row_number() OVER (PARTITION BY run ORDER BY created_at, _id) + 99) // 100 AS page
FROM manga_docs WHERE created_at >= '1900-01-01'
