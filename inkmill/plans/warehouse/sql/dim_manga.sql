SELECT _id AS doc_id, id AS manga_id, type, a.title['en'] AS title_en, a.title['ja'] AS title_ja,
    read_integer(a.year) AS year, a.status, a.publicationDemographic AS demographic,
    a.contentRating AS content_rating, a.originalLanguage AS original_language,
    read_time(a.createdAt) AS created_at, read_time(a.updatedAt) AS updated_at, a.isLocked AS is_locked,
    a.lastChapter AS last_chapter, a.lastVolume AS last_volume,
    a.latestUploadedChapter AS latest_uploaded_chapter, read_integer(a.version) AS version, a.state,
    a.chapterNumbersResetOnNewVolume AS chapter_numbers_reset_on_new_volume
FROM (SELECT *, attributes AS a FROM manga_docs WHERE id <> '')
