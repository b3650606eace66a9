WITH fields(collection, field, expected, raw) AS (
    SELECT 'manga_docs', 'year', 'integer', list(attributes.year) FROM manga_docs
    UNION ALL SELECT 'manga_docs', 'createdAt', 'time', list(attributes.createdAt) FROM manga_docs
    UNION ALL SELECT 'manga_docs', 'updatedAt', 'time', list(attributes.updatedAt) FROM manga_docs
    UNION ALL SELECT 'chapter_docs', 'pages', 'integer', list(attributes.pages) FROM chapter_docs
    UNION ALL SELECT 'chapter_docs', 'publishAt', 'time', list(attributes.publishAt) FROM chapter_docs
    UNION ALL SELECT 'stat_docs', 'follows', 'integer', list(statistics.follows) FROM stat_docs
    UNION ALL SELECT 'stat_docs', 'unavailableChaptersCount', 'integer',
        list(statistics.unavailableChaptersCount) FROM stat_docs
    UNION ALL SELECT 'stat_docs', 'threadId', 'integer', list(statistics.comments.threadId) FROM stat_docs
    UNION ALL SELECT 'stat_docs', 'repliesCount', 'integer', list(statistics.comments.repliesCount)
        FROM stat_docs
    UNION ALL SELECT 'stat_docs', 'average', 'float', list(statistics.rating.average) FROM stat_docs
    UNION ALL SELECT 'stat_docs', 'bayesian', 'float', list(statistics.rating.bayesian) FROM stat_docs
    UNION ALL SELECT 'stat_docs', 'snapshotTime', 'time', list(snapshotTime) FROM stat_docs
), sorted AS (
    SELECT *, coalesce([v FOR v IN raw IF v <> ''], []) AS filled,
        [v FOR v IN filled IF CASE WHEN field = 'snapshotTime' THEN read_epoch(v) IS NULL
            WHEN expected = 'time' THEN read_time(v) IS NULL ELSE read_number(v) IS NULL END] AS bad
    FROM fields
)
SELECT collection, field, expected, coalesce(len(raw), 0) - len(filled) AS missing,
    len(filled) - len(bad) AS readable, len(bad) AS unreadable, list_min(bad) AS example
FROM sorted
