SELECT count(*) AS stored, coalesce(max(number) + 1, 1) AS start_id,
    count(*) FILTER (state IN ('ok', 'partial_error')) AS collected,
    greatest(78000 - collected, 0) AS remaining, start_id + nullif(remaining, 0) - 1 AS last_planned_id
FROM (
    SELECT source_id::BIGINT AS number, arg_max(status, recency) AS state
    FROM attempts WHERE source = 'mal_api' AND regexp_full_match(source_id, '[0-9]{1,15}') GROUP BY 1
)
