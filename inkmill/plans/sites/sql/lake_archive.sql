SELECT record_id, source, strftime(fetched_at, '%Y') AS yyyy, strftime(fetched_at, '%m') AS mm,
    strftime(fetched_at, '%d') AS dd, sha1(_id) AS key_sha1, status, a.main['title'] AS title, review_count,
    recommendation_count
FROM attempts a
