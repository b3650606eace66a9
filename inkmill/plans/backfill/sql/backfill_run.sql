WITH candidates AS (
    SELECT DISTINCT id FROM manga_docs WHERE trimmed(id) <> ''
), new_tags AS (
    SELECT DISTINCT t ->> 'id' AS _id
    FROM tag_listings, unnest(json_extract(try_cast(body AS JSON), '$.data[*]')) entries(t)
    WHERE http_code = 200 AND json_type(t, '$.id') = 'VARCHAR' AND (t ->> 'id') <> '' AND NOT EXISTS (FROM tag_docs)
    QUALIFY rank() OVER (ORDER BY fetched_at, listing_id) = 1
), new_statistics AS (
    SELECT DISTINCT work || '_' || floor(epoch(fetched_at))::BIGINT AS stat_id, work
    FROM fetches, unnest(json_keys(doc, '$.statistics')) entries(work)
    WHERE kind = 'statistics' AND stat_id NOT IN (SELECT _id FROM stat_docs)
), pages AS (
    FROM fetches ANTI JOIN chapter_docs ON mangaId = source_id
    WHERE kind = 'chapter_feed' AND source_id <> '' AND doc IS NOT NULL AND page >= 1
    QUALIFY rank() OVER (PARTITION BY source_id, page ORDER BY recency DESC) = 1
), new_chapters AS (
    SELECT c ->> 'id' AS chapter_id, source_id, json_extract(c, '$.relationships[*]') AS links
    FROM (
        FROM pages WHERE json_array_length(doc, '$.data') > 0
        QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY page) = page
    ), unnest(json_extract(doc, '$.data[*]')) WITH ORDINALITY AS entries(c, place)
    WHERE chapter_id <> '' AND chapter_id NOT IN (SELECT _id FROM chapter_docs)
    QUALIFY rank() OVER (PARTITION BY chapter_id ORDER BY source_id, page, place) = 1
), new_related AS (
    SELECT source_id, json_extract(doc, '$.data.relationships[*]') AS links
    FROM fetches ANTI JOIN related_docs ON _id = source_id
    WHERE kind = 'manga' AND source_id <> '' AND (doc IS NOT NULL OR http_code = 404)
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY recency) = 1
), mentions(kind, id, in_chapter) AS (
    SELECT r.type, r.id, false FROM related_docs, unnest(relationships) t(r)
    UNION SELECT r ->> 'type', r ->> 'id', false FROM new_related, unnest(links) t(r)
    UNION SELECT r.type, r.id, true FROM chapter_docs, unnest(relationships) t(r)
    UNION SELECT r ->> 'type', r ->> 'id', true FROM new_chapters, unnest(links) t(r)
), wanted(phase, id) AS (
    SELECT 'tags', 'any'
    UNION SELECT unnest(['statistics', 'chapters', 'related']), id FROM candidates
    UNION SELECT CASE WHEN kind = 'scanlation_group' THEN 'groups' WHEN in_chapter THEN NULL
        WHEN kind = 'cover_art' THEN 'cover_arts' WHEN kind IN ('author', 'artist') THEN 'creators' END, id
    FROM mentions WHERE id <> ''
), before_entities(phase, id, is_new) AS (
    SELECT 'tags', 'any', false FROM tag_docs UNION ALL SELECT 'tags', 'any', true FROM new_tags
    UNION ALL SELECT 'statistics', mangaId, false FROM stat_docs
    UNION ALL SELECT 'statistics', work, true FROM new_statistics
    UNION ALL SELECT 'chapters', mangaId, false FROM chapter_docs
    UNION ALL SELECT 'chapters', source_id, true FROM new_chapters
    UNION ALL SELECT 'related', _id, false FROM related_docs
    UNION ALL SELECT 'related', source_id, true FROM new_related
    UNION ALL SELECT 'cover_arts', _id, false FROM cover_docs
    UNION ALL SELECT 'creators', _id, false FROM creator_docs
    UNION ALL SELECT 'groups', _id, false FROM group_docs
), held AS (
    FROM before_entities
    UNION ALL SELECT phase, id, true FROM wanted ANTI JOIN before_entities USING (phase, id)
    SEMI JOIN fetches ON source_id = id AND doc IS NOT NULL
        AND phase = MAP {'cover': 'cover_arts', 'author': 'creators', 'group': 'groups'}[kind]
), lacking AS (
    SELECT phase, count(*) FILTER (is_new IS NOT false) AS before, count(*) FILTER (is_new IS NULL) AS after
    FROM wanted LEFT JOIN (SELECT phase, id, bool_and(is_new) AS is_new FROM held GROUP BY ALL) USING (phase, id)
    GROUP BY phase
)
SELECT phase, place::INT AS position, count(*) FILTER (NOT is_new) AS documents_before,
    count(*) FILTER (is_new) AS inserted, count(is_new) AS documents_after,
    coalesce(before, 0) AS pending_before, coalesce(after, 0) AS pending_after
FROM unnest(['tags', 'statistics', 'chapters', 'related', 'cover_arts', 'creators', 'groups'])
    WITH ORDINALITY AS phases(phase, place)
LEFT JOIN held USING (phase) LEFT JOIN lacking USING (phase) GROUP BY ALL
