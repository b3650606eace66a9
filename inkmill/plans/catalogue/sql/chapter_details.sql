WITH records AS (
    SELECT *, coalesce(nullif(mangaId, ''), [r.id FOR r IN relationships IF r.type = 'manga' AND r.id <> ''][1])
        AS manga_id
    FROM chapters QUALIFY rank() OVER (PARTITION BY chapter_id ORDER BY _id DESC) = 1
), teams AS (
    SELECT data.id AS team, nullif(data.attributes.name, '') AS label
    FROM group_docs QUALIFY rank() OVER (PARTITION BY data.id ORDER BY _id DESC) = 1
), links AS (
    SELECT chapter_id, r.id AS linked, min(place) AS place
    FROM records, unnest(relationships) WITH ORDINALITY AS entries(r, place)
    WHERE r.type = 'scanlation_group' AND r.id <> '' GROUP BY ALL
), gathered AS (
    SELECT chapter_id, string_agg(linked, ',' ORDER BY place) AS group_ids,
        string_agg(label, '; ' ORDER BY place) AS group_names, count(*) - count(team) AS unknown_groups
    FROM links LEFT JOIN teams ON team = linked GROUP BY chapter_id
)
SELECT chapter_id, manga_id, w.attributes.title['en'] AS work_title, c.attributes.volume, c.attributes.chapter,
    c.attributes.title, c.attributes.translatedLanguage AS translated_language,
    read_time(c.attributes.publishAt) AS publish_at, read_integer(c.attributes.pages) AS pages,
    coalesce(group_ids, '') AS group_ids, coalesce(group_names, '') AS group_names,
    [r.id FOR r IN c.relationships IF r.type = 'user' AND r.id <> ''][1] AS uploader_id,
    coalesce(unknown_groups, 0) + (manga_id IS NOT NULL AND w.id IS NULL)::INT AS unresolved
FROM records c LEFT JOIN works w ON w.id = manga_id LEFT JOIN gathered USING (chapter_id)
