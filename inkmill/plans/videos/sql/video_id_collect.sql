WITH mentions AS (
    SELECT search_id, fetched_at, manga_id, query, video_id, min(place) AS first_place
    FROM video_searches, unnest(
        regexp_extract_all(html, '"videoId":"([A-Za-z0-9_-]{11})"', 1)
    ) WITH ORDINALITY AS ids(video_id, place)
    WHERE http_code = 200 GROUP BY ALL
), found AS (
    SELECT *, (rank() OVER (PARTITION BY search_id ORDER BY first_place))::INT AS position
    FROM mentions QUALIFY position <= 50
), counts AS (
    SELECT video_id, fallback_views,
        nullif(try_cast(regexp_extract(watch_html, '"viewCount":"([0-9]{1,18})"', 1) AS BIGINT), 0) AS shown
    FROM visits QUALIFY rank() OVER (PARTITION BY video_id ORDER BY recency DESC) = 1
)
SELECT video_id, coalesce(shown, fallback_views) AS view_count,
    if(shown IS NULL, 'fallback', 'page') AS method, search_id, manga_id, query, position
FROM found JOIN counts USING (video_id) WHERE view_count >= 1000
QUALIFY rank() OVER (PARTITION BY video_id ORDER BY fetched_at, search_id) = 1
