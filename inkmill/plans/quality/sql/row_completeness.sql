WITH cells(table_name, cells) AS (
    SELECT 'dim_manga', [id, a.title['en'], a.title['ja'], a.originalLanguage, a.publicationDemographic,
        a.status, a.contentRating, a.year, a.createdAt, a.updatedAt, a.isLocked::TEXT, a.lastChapter,
        a.lastVolume, a.latestUploadedChapter, a.version, a.state, a.chapterNumbersResetOnNewVolume::TEXT]
    FROM (SELECT *, attributes AS a FROM manga_docs WHERE id <> '')
    UNION ALL SELECT 'fact_chapters', [_id, mangaId, fetched_at, a.volume, a.chapter, a.title,
        a.translatedLanguage, a.externalUrl, a.isUnavailable::TEXT, a.publishAt, a.readableAt, a.createdAt,
        a.updatedAt, a.pages, a.version]
    FROM (SELECT *, attributes AS a FROM chapter_docs WHERE mangaId <> '')
    UNION ALL SELECT 'fact_statistics', [_id, mangaId, fetched_at, snapshotTime, source, s.follows,
        s.unavailableChaptersCount, s.rating.average, s.rating.bayesian, s.comments.threadId,
        s.comments.repliesCount]
    FROM (SELECT *, statistics AS s FROM stat_docs WHERE mangaId <> '' AND statistics IS NOT NULL)
)
SELECT table_name, list_count(cells)::INT AS filled_cells, len(cells)::INT AS expected_cells,
    count(*) AS row_count
FROM cells GROUP BY ALL
