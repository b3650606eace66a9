WITH classed AS (
    SELECT source, fetched_at::DATE AS day, CASE
        WHEN http_code = 403 OR regexp_matches(
            lower(body), 'verifying you are human|just a moment|challenge-platform|cf_chl_|turnstile|ray id:'
        ) THEN 403
        WHEN http_code IN (404, 429) OR http_code = 200 AND body <> '' THEN http_code
        ELSE 0
    END AS code
    FROM fetches
)
SELECT source, day, count(*) AS requests, count(*) FILTER (code = 200) AS succeeded,
    count(*) FILTER (code = 403) AS blocked, count(*) FILTER (code = 404) AS not_found,
    count(*) FILTER (code = 429) AS throttled, count(*) FILTER (code = 0) AS failed
FROM classed GROUP BY ALL
