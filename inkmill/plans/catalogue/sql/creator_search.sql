WITH credits AS (
    SELECT r.id AS credited, count(DISTINCT id) AS total FROM manga_docs, unnest(relationships) t(r)
    WHERE id <> '' AND r.type IN ('author', 'artist') GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY data.attributes.name, data.id))::INT AS position, data.id AS creator_id,
    data.attributes.name, coalesce(total, 0) AS works
FROM creators LEFT JOIN credits ON credited = data.id
WHERE regexp_matches(data.attributes.name, '[Oo][Xx]') QUALIFY position <= 10
