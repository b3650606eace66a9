SELECT manga_id, count(*) AS snapshots, min(snapshot_time) AS first_snapshot_time,
    max(snapshot_time) AS last_snapshot_time, first(follows ORDER BY snapshot_time, stat_id) AS first_follows,
    last(follows ORDER BY snapshot_time, stat_id) AS last_follows,
    last(rating_avg ORDER BY snapshot_time, stat_id) AS last_rating
FROM snapshots GROUP BY manga_id
