WITH judged AS (
    SELECT *, review_count + recommendation_count > 0 AS brought,
        brought OR status IN ('ok', 'no_reviews') AS success,
        brought OR a.main['title'] <> '' OR a.main['synopsis'] <> '' AS useful
    FROM attempts a
)
SELECT source, count(*) AS records, count(*) FILTER (status = 'ok') AS ok_records,
    count(*) FILTER (review_count > 0) AS with_reviews, count(*) FILTER (success) AS successes,
    100 * successes / records AS success_rate, count(*) FILTER (useful) AS working,
    100 * working / records AS working_rate, sum(review_count)::BIGINT AS total_reviews,
    sum(recommendation_count)::BIGINT AS total_recommendations,
    avg(review_count) FILTER (success) AS avg_reviews,
    avg(recommendation_count) FILTER (success) AS avg_recommendations
FROM judged GROUP BY source
