SELECT video_id, place::INT AS position, coalesce(c.authorDisplayName, '') AS author,
    coalesce(c.text, '') AS text, coalesce(c.likeCount, 0) AS like_count,
    coalesce(c.publishedAt, '') AS published_at
FROM (FROM visits WHERE len(comments) > 0 QUALIFY rank() OVER (PARTITION BY video_id ORDER BY recency) = 1),
    unnest(comments) WITH ORDINALITY AS entries(c, place)
WHERE place <= 50
