WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY source ORDER BY recency) AS idle
    FROM fetches
), entries AS (
    SELECT *, count(*) FILTER (idle IS NULL OR idle > 1800e6) OVER (PARTITION BY source ORDER BY recency) AS run
    FROM gaps
), runs AS (
    SELECT source, run, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
        epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS micros, count(DISTINCT url) AS urls,
        count(DISTINCT url) FILTER (http_code = 200) AS done
    FROM entries GROUP BY 1, 2
)
SELECT source, run, md5(replace(started_at::VARCHAR, ' ', 'T') || ' ' || source) AS trace_id, started_at, ended_at,
    micros // 1000 AS elapsed_ms, requests, done, urls - done AS failed,
    CASE WHEN micros > 0 THEN done / (micros / 1e6) ELSE 0 END AS per_second
FROM runs
