SELECT _id AS stat_id, mangaId AS manga_id, read_epoch(snapshotTime) AS snapshot_time,
    read_time(fetched_at) AS fetched_at, coalesce(source, '') AS source,
    read_integer(statistics.follows) AS follows, read_number(statistics.rating.average) AS rating_avg,
    read_number(statistics.rating.bayesian) AS rating_bayesian,
    read_integer(statistics.unavailableChaptersCount) AS unavailable_chapters_count,
    read_integer(statistics.comments.threadId) AS comments_thread_id,
    read_integer(statistics.comments.repliesCount) AS comments_replies_count
FROM stat_docs WHERE mangaId <> '' AND statistics IS NOT NULL
