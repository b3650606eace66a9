WITH entries AS (
    SELECT recency, e.key AS manga_id, date_trunc('second', fetched_at) AS snapshot_time,
        e.value ->> ['$.follows', '$.rating.average', '$.rating.bayesian', '$.comments.repliesCount'] AS raw
    FROM (FROM fetches WHERE kind = 'statistics' AND json_type(doc, '$.statistics') = 'OBJECT'),
        json_each(doc, '$.statistics') e
)
SELECT manga_id || '_' || epoch(snapshot_time)::BIGINT AS stat_id, manga_id, snapshot_time,
    read_integer(raw[1]) AS follows, read_number(raw[2]) AS rating_avg,
    read_number(raw[3]) AS rating_bayesian, read_integer(raw[4]) AS replies_count
FROM entries WHERE stat_id NOT IN (SELECT _id FROM stat_docs)
QUALIFY rank() OVER (PARTITION BY stat_id ORDER BY recency) = 1
