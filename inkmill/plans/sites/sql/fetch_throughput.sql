SELECT source, kind, count(*) AS requests, count(DISTINCT url) FILTER (http_code = 200) AS done,
    count(DISTINCT url) - done AS pending,
    date_diff('microsecond', min(fetched_at), max(fetched_at)) / 1e6 AS elapsed_seconds,
    avg(elapsed_ms) AS avg_elapsed_ms, done * 3600 / nullif(elapsed_seconds, 0) AS per_hour,
    per_hour * 24 AS per_day, pending / nullif(per_hour, 0) AS eta_hours
FROM fetches GROUP BY source, kind
