WITH hits AS (
    SELECT id AS manga_id, a.title['en'] AS title_en, a.status, read_integer(a.year) AS year,
        read_time(a.createdAt) AS created_at
    FROM (
        SELECT id, attributes AS a, [t.id FOR t IN attributes.tags] AS tag_ids,
            flatten([map_values(m) FOR m IN list_prepend(attributes.title, attributes.altTitles)]) AS titles
        FROM works
    ) w
    WHERE list_bool_or([regexp_matches(t, '[Tt][Hh][Ee]') FOR t IN titles])
        AND a.status IN ('ongoing', 'completed') AND a.originalLanguage IN ('ja', 'ko')
        AND a.contentRating IN ('safe', 'suggestive') AND created_at >= '2019-01-01'
        AND EXISTS (FROM tag_docs WHERE attributes.name['en'] = 'Lantern Tales' AND _id IN tag_ids)
        AND NOT EXISTS (FROM tag_docs WHERE attributes.name['en'] = 'Harbor Tales' AND _id IN tag_ids)
        AND EXISTS (FROM chapter_docs WHERE mangaId = w.id AND attributes.isUnavailable IS NOT TRUE)
)
SELECT (row_number() OVER (ORDER BY created_at DESC, manga_id))::INT AS position, *
FROM hits QUALIFY position <= 100
