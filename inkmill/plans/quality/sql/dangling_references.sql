WITH mentions(link, missing_id, _id) AS (
    SELECT 'manga_tag', unnest(attributes.tags).id, _id FROM manga_docs
    UNION ALL SELECT 'manga_creator', r.id, _id FROM manga_docs, unnest(relationships) t(r)
        WHERE r.type IN ('author', 'artist')
    UNION ALL SELECT 'manga_cover', r.id, _id FROM manga_docs, unnest(relationships) t(r)
        WHERE r.type = 'cover_art'
    UNION ALL SELECT 'chapter_group', r.id, _id FROM chapter_docs, unnest(relationships) t(r)
        WHERE r.type = 'scanlation_group'
    UNION ALL SELECT 'chapter_manga', mangaId, _id FROM chapter_docs
    UNION ALL SELECT 'statistics_manga', mangaId, _id FROM stat_docs
    UNION ALL SELECT 'related_manga', r.id, _id FROM related_docs, unnest(relationships) t(r)
        WHERE r.type = 'manga'
), known(link, missing_id) AS (
    SELECT 'manga_tag', _id FROM tag_docs
    UNION ALL SELECT 'manga_creator', data.id FROM creator_docs
    UNION ALL SELECT 'manga_cover', data.id FROM cover_docs
    UNION ALL SELECT 'chapter_group', data.id FROM group_docs
    UNION ALL SELECT unnest(['chapter_manga', 'statistics_manga', 'related_manga']), id FROM manga_docs
)
SELECT link, missing_id, count(*) AS mentions, min(_id) AS first_doc_id
FROM mentions ANTI JOIN known USING (link, missing_id) WHERE missing_id <> '' GROUP BY ALL
