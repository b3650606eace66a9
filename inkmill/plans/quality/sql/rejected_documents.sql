SELECT 'manga_docs' AS collection, _id AS doc_id, 'missing_id' AS reason
FROM manga_docs WHERE coalesce(id, '') = ''
UNION ALL SELECT 'creator_docs', _id, 'missing_id' FROM creator_docs WHERE coalesce(data.id, '') = ''
UNION ALL SELECT 'cover_docs', _id, 'missing_id' FROM cover_docs WHERE coalesce(data.id, '') = ''
UNION ALL SELECT 'group_docs', _id, 'missing_id' FROM group_docs WHERE coalesce(data.id, '') = ''
UNION ALL SELECT 'chapter_docs', _id, 'missing_manga_id' FROM chapter_docs WHERE coalesce(mangaId, '') = ''
UNION ALL SELECT 'stat_docs', _id, 'missing_manga_id' FROM stat_docs WHERE coalesce(mangaId, '') = ''
UNION ALL SELECT 'stat_docs', _id, 'missing_statistics'
FROM stat_docs WHERE mangaId <> '' AND statistics IS NULL
