SELECT *, lag(rating_avg) OVER series AS previous_rating_avg,
    follows - lag(follows) OVER series AS follows_change,
    date_diff('second', lag(snapshot_time) OVER series, snapshot_time) AS seconds_since
FROM snapshots WINDOW series AS (PARTITION BY manga_id ORDER BY snapshot_time, stat_id)
