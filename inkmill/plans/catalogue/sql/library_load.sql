SELECT id AS manga_id, coalesce(a.title['en'], map_values(a.title)[1], '') AS title,
    coalesce(a.description['en'], map_values(a.description)[1], '') AS description,
    'https://uploads.example/covers/' || id || '/'
        || (SELECT nullif(data.attributes.fileName, '') FROM cover_docs WHERE _id = cover_id) AS cover_url,
    (SELECT rating_avg FROM last_snapshots s WHERE s.manga_id = w.id) AS score,
    a.status, read_integer(a.year) AS year,
    strftime(read_time(a.createdAt), '%Y-%m-%d %H:%M:%S') AS created_at,
    (SELECT count(DISTINCT e) FROM unnest(flatten([map_entries(m) FOR m IN a.altTitles])) t(e)
        WHERE e.value IS NOT NULL) AS alt_titles,
    (SELECT count(*) FROM tag_docs WHERE list_contains(tag_ids, _id)) AS tags,
    coalesce(len(list_distinct(a.availableTranslatedLanguages)), 0) AS languages,
    (SELECT count(*) FROM creator_docs WHERE result = 'ok' AND list_contains(creator_ids, _id)) AS creators,
    (SELECT count(DISTINCT chapter_id) FROM chapters
        WHERE mangaId = w.id AND attributes.translatedLanguage IN ('vi', 'en')) AS chapters
FROM (
    SELECT id, attributes AS a, [r.id FOR r IN relationships IF r.type = 'cover_art'][1] AS cover_id,
        [t.id FOR t IN attributes.tags] AS tag_ids,
        [r.id FOR r IN relationships IF r.type IN ('author', 'artist')] AS creator_ids
    FROM works
) w
