WITH pages AS (
    FROM fetches ANTI JOIN chapter_docs ON mangaId = source_id
    WHERE kind = 'chapter_feed' AND source_id <> '' AND doc IS NOT NULL AND page >= 1
    QUALIFY rank() OVER (PARTITION BY source_id, page ORDER BY recency DESC) = 1
), unbroken AS (
    FROM pages WHERE json_array_length(doc, '$.data') > 0
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY page) = page
), listed AS (
    SELECT *, c ->> 'id' AS chapter_id, c -> 'attributes' AS a, c ->> '$.attributes.publishAt' AS published
    FROM unbroken, unnest(json_extract(doc, '$.data[*]')) WITH ORDINALITY AS entries(c, place)
)
SELECT chapter_id, source_id AS manga_id, page, a ->> 'volume' AS volume, a ->> 'chapter' AS chapter,
    a ->> 'title' AS title, a ->> 'translatedLanguage' AS translated_language,
    read_time(published) AS publish_at, fetched_at
FROM listed WHERE chapter_id <> '' AND chapter_id NOT IN (SELECT _id FROM chapter_docs)
QUALIFY rank() OVER (PARTITION BY chapter_id ORDER BY source_id, page, place) = 1
