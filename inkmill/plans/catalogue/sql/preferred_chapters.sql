SELECT mangaId AS manga_id, coalesce(attributes.chapter, 'Unknown') AS chapter,
    max(attributes.translatedLanguage) AS language,
    if(language = 'vi', 'Vietnamese Translation', 'English Translation') AS label,
    coalesce(min(chapter_id) FILTER (attributes.translatedLanguage = 'vi'), min(chapter_id)) AS chapter_id,
    count(DISTINCT chapter_id) AS candidates
FROM chapters WHERE mangaId <> '' AND attributes.translatedLanguage IN ('vi', 'en') GROUP BY 1, 2
