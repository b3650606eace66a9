SELECT _id AS doc_id, place::INT AS position, chapter_id, r.id AS group_id,
    read_time(r.attributes.createdAt) AS created_at, read_time(r.attributes.updatedAt) AS updated_at
FROM chapters, unnest(relationships) WITH ORDINALITY AS entries(r, place)
WHERE mangaId <> '' AND r.type = 'scanlation_group' AND r.id <> ''
