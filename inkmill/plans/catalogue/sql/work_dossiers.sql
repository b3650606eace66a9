WITH chosen AS (SELECT manga_id FROM last_snapshots ORDER BY follows DESC NULLS LAST, manga_id LIMIT 10),
copies AS (FROM chosen JOIN manga_docs ON id = manga_id),
their_chapters AS (FROM chosen JOIN chapter_docs ON mangaId = manga_id)
SELECT manga_id, 'manga_docs' AS collection, _id AS doc_id FROM copies
UNION SELECT manga_id, 'chapter_docs', _id FROM their_chapters
UNION SELECT manga_id, 'stat_docs', _id FROM chosen JOIN stat_docs ON mangaId = manga_id
UNION SELECT manga_id, 'related_docs', _id FROM chosen JOIN related_docs ON _id = manga_id
UNION SELECT manga_id, 'creator_docs', d._id FROM (SELECT manga_id, unnest(relationships) AS r FROM copies)
    JOIN creator_docs d ON d.data.id = r.id WHERE r.type IN ('author', 'artist') AND r.id <> ''
UNION SELECT manga_id, 'cover_docs', d._id FROM (SELECT manga_id, unnest(relationships) AS r FROM copies)
    JOIN cover_docs d ON d.data.id = r.id WHERE r.type = 'cover_art' AND r.id <> ''
UNION SELECT manga_id, 'group_docs', d._id FROM (SELECT manga_id, unnest(relationships) AS r FROM their_chapters)
    JOIN group_docs d ON d.data.id = r.id WHERE r.type = 'scanlation_group' AND r.id <> ''
