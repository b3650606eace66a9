WITH linked AS (
    SELECT e.key AS site, trimmed(e.value) AS site_id, count(*) AS works
    FROM works, unnest(map_entries(attributes.links)) t(e)
    WHERE site IN ('al', 'ap', 'mu', 'mal') AND site_id <> '' GROUP BY ALL
), pending AS (
    SELECT linked.*, count(record_id) AS failed_attempts
    FROM linked LEFT JOIN attempts ON _id = site || '_' || site_id
    GROUP BY ALL HAVING count(*) FILTER (status IN ('ok', 'no_reviews')) = 0
)
SELECT *, rank() OVER (PARTITION BY site ORDER BY failed_attempts, site_id) AS position,
    (position + 99) // 100 AS batch
FROM pending
