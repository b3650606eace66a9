SELECT _id AS doc_id, chapter_id, mangaId AS manga_id, a.volume, a.chapter, a.title,
    a.translatedLanguage AS translated_language, a.externalUrl AS external_url,
    a.isUnavailable AS is_unavailable, read_time(a.publishAt) AS publish_at,
    read_time(a.readableAt) AS readable_at, read_time(a.createdAt) AS created_at,
    read_time(a.updatedAt) AS updated_at, read_integer(a.pages) AS pages, read_integer(a.version) AS version,
    read_time(fetched_at) AS fetched_at
FROM (SELECT *, attributes AS a FROM chapters WHERE mangaId <> '')
