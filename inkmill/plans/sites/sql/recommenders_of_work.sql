SELECT _id AS record_key, r.main['title'] AS title, min(place)::INT AS first_position, count(*) AS matches,
    recommendation_count
FROM (
    FROM attempts WHERE source IN ('mal', 'mal_api') AND status = 'ok'
    QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1
) r, unnest(recommendations) WITH ORDINALITY AS entries(e, place)
WHERE e.id = '20' GROUP BY ALL
