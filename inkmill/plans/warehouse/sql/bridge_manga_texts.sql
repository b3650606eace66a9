WITH maps AS (
    SELECT _id, id, 'alt_title' AS kind, place, texts
    FROM manga_docs, unnest(attributes.altTitles) WITH ORDINALITY AS titles(texts, place)
    UNION ALL SELECT _id, id, 'description', 1, attributes.description FROM manga_docs
    UNION ALL SELECT _id, id, 'link', 1, attributes.links FROM manga_docs
)
SELECT _id AS doc_id, kind, place::INT AS position, e.key AS code, id AS manga_id,
    regexp_replace(regexp_replace(e.value, '\r\n|\r', chr(10), 'g'), '[^\t\n -\x{10FFFF}]', ' ', 'g') AS text
FROM maps, unnest(map_entries(texts)) AS entries(e) WHERE id <> '' AND e.value IS NOT NULL
