WITH hits AS (
    SELECT chapter_id, mangaId AS manga_id, a.chapter, a.translatedLanguage AS translated_language,
        read_time(a.publishAt) AS publish_at, read_integer(a.pages) AS pages
    FROM (
        SELECT *, attributes AS a FROM chapters
        QUALIFY rank() OVER (PARTITION BY chapter_id ORDER BY _id DESC) = 1
    )
    WHERE translated_language IN ('vi', 'en') AND publish_at BETWEEN '2021-01-01' AND '2025-09-01'
        AND pages IS DISTINCT FROM 0 AND coalesce(a.externalUrl, '') = '' AND a.isUnavailable IS NOT TRUE
        AND mangaId IN (SELECT id FROM works WHERE attributes.contentRating IN ('safe', 'suggestive'))
)
SELECT (row_number() OVER (ORDER BY publish_at DESC, chapter_id))::INT AS position, *
FROM hits QUALIFY position BETWEEN 21 AND 120
