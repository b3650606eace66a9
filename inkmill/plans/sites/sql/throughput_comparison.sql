WITH weeks AS (
    SELECT source, kind, date_trunc('week', fetched_at)::DATE AS week_start, count(DISTINCT url) AS targets,
        (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS elapsed_seconds,
        nullif(elapsed_seconds, 0) / targets AS seconds_per_target
    FROM fetch_log GROUP BY 1, 2, 3
)
SELECT *, 86400 / seconds_per_target AS daily_capacity, daily_capacity >= 87000 AS meets_goal,
    lag(week_start) OVER in_time AS previous_week,
    100 * (lag(seconds_per_target) OVER in_time - seconds_per_target) / lag(seconds_per_target) OVER in_time
        AS percent_faster
FROM weeks WINDOW in_time AS (PARTITION BY source, kind ORDER BY week_start)
