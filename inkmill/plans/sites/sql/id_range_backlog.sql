WITH collected AS (
    SELECT DISTINCT source_id::BIGINT AS id FROM attempts
    WHERE source IN ('mal', 'mal_api') AND regexp_full_match(source_id, '[1-9][0-9]{0,14}')
), wanted AS (
    SELECT id, row_number() OVER (ORDER BY id) AS place
    FROM (SELECT unnest(generate_series(1, greatest(150000, max(id)))) AS id FROM collected)
    ANTI JOIN collected USING (id)
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS missing, (min(place) + 99) // 100 AS first_batch,
    (max(place) + 99) // 100 AS last_batch
FROM wanted GROUP BY id - place
