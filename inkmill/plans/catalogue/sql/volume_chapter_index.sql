SELECT *, (sum(uploads) OVER (PARTITION BY manga_id, language, volume))::BIGINT AS volume_uploads
FROM (
    SELECT mangaId AS manga_id, coalesce(nullif(attributes.translatedLanguage, ''), 'none') AS language,
        coalesce(nullif(attributes.volume, ''), 'none') AS volume,
        coalesce(nullif(attributes.chapter, ''), 'none') AS chapter, count(DISTINCT chapter_id) AS uploads,
        string_agg(DISTINCT chapter_id, ',' ORDER BY chapter_id) AS chapter_ids
    FROM chapters WHERE mangaId <> '' GROUP BY ALL
)
