WITH links AS (
    SELECT id, attributes.title['en'] AS title, e.key AS site, trimmed(e.value) AS site_id
    FROM works, unnest(map_entries(attributes.links)) t(e)
    WHERE site IN ('al', 'ap', 'mu', 'mal') AND site_id <> ''
), recommended AS (
    SELECT _id, coalesce(nullif(r.id, ''), nullif(r.slug, ''), regexp_extract(r.url, '/(manga|series)/([^/?#]*)', 2))
        AS target_id
    FROM (
        FROM attempts WHERE recommendation_count > 0 QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1
    ), unnest(recommendations) t(r)
)
SELECT one.id AS manga_id, other.id AS recommended_id, other.title AS recommended_title,
    string_agg(DISTINCT one.site, ',' ORDER BY one.site) AS sites, count(DISTINCT one.site) AS site_count
FROM recommended JOIN links one ON _id = one.site || '_' || one.site_id
JOIN links other ON other.site = one.site AND other.site_id = target_id AND other.id <> one.id
GROUP BY ALL
