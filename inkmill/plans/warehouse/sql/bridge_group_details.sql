WITH valid AS (FROM group_docs WHERE data.id <> '')
SELECT _id AS doc_id, data.id AS group_id, 'alt_name' AS kind, place::INT AS position, e.key AS code, e.value
FROM valid, unnest(data.attributes.altNames) WITH ORDINALITY AS maps(m, place), unnest(map_entries(m)) AS t(e)
UNION ALL SELECT _id, data.id, 'language', place::INT, code, NULL
FROM valid, unnest(data.attributes.focusedLanguages) WITH ORDINALITY AS codes(code, place)
UNION ALL SELECT _id, data.id, 'relationship', place::INT, r.type, r.id
FROM valid, unnest(data.relationships) WITH ORDINALITY AS entries(r, place)
