WITH listed AS (
    SELECT *, trimmed(r.score) AS written_score
    FROM (
        FROM attempts WHERE review_count > 0 QUALIFY rank() OVER (PARTITION BY _id ORDER BY recency DESC) = 1
    ), unnest(reviews) WITH ORDINALITY AS entries(r, place)
)
SELECT _id AS record_key, place::INT AS position, source, r.reviewId AS review_id, r.user AS author,
    CASE WHEN regexp_full_match(written_score, '[0-9]{1,9}') THEN written_score::INT END AS score,
    r.date AS posted, nullif(left(collapsed(r.text), 3000), '') AS text
FROM listed
