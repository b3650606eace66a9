WITH links AS (
    SELECT id AS manga_id, e.key AS site, trimmed(e.value) AS site_id
    FROM works, unnest(map_entries(attributes.links)) t(e)
    WHERE site IN ('al', 'ap', 'mu', 'mal') AND site_id <> ''
), records AS (
    FROM attempts WHERE status IN ('ok', 'no_reviews')
    QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1
)
SELECT links.*, record_id IS NOT NULL AS matched, record_id, r.main['title'] AS site_title,
    read_number(r.main['rating']) AS site_rating, review_count, rating_avg AS catalogue_rating
FROM links LEFT JOIN records r ON _id = site || '_' || site_id LEFT JOIN last_snapshots USING (manga_id)
