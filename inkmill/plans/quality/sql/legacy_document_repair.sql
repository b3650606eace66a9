SELECT 'chapter_docs' AS collection, _id AS doc_id,
    [r.id FOR r IN relationships IF r.type = 'manga' AND r.id <> ''][1] AS manga_id,
    attributes.chapter AS label
FROM chapter_docs WHERE coalesce(mangaId, '') = '' AND manga_id IS NOT NULL
UNION ALL SELECT 'stat_docs', _id, _id, statistics.follows
FROM stat_docs WHERE coalesce(mangaId, '') = '' AND statistics IS NOT NULL AND _id IN (SELECT id FROM works)
UNION ALL SELECT 'creator_docs', _id, NULL, attributes.name
FROM creator_docs WHERE coalesce(data.id, '') = '' AND attributes IS NOT NULL
UNION ALL SELECT 'group_docs', _id, NULL, attributes.name
FROM group_docs WHERE coalesce(data.id, '') = '' AND attributes IS NOT NULL
UNION ALL SELECT 'cover_docs', _id, [r.id FOR r IN relationships IF r.type = 'manga' AND r.id <> ''][1],
    attributes.fileName
FROM cover_docs WHERE coalesce(data.id, '') = '' AND attributes IS NOT NULL
