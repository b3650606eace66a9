WITH firsts AS (
    SELECT _id, source, r, place,
        coalesce(nullif(r.id, ''), nullif(r.slug, ''), regexp_extract(r.url, '/(manga|series)/([^/?#]*)', 2))
            AS target_id
    FROM (
        FROM attempts WHERE recommendation_count > 0
        QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1
    ), unnest(recommendations) WITH ORDINALITY AS entries(r, place)
    WHERE target_id <> '' QUALIFY rank() OVER (PARTITION BY _id, target_id ORDER BY place) = 1
)
SELECT _id AS record_key, target_id, (rank() OVER (PARTITION BY _id ORDER BY place))::INT AS position, source,
    r.title, r.url, left(r.reason, 200) AS reason
FROM firsts
