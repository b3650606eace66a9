SELECT _id AS doc_id, place::INT AS position, id AS manga_id, r.id AS related_id, r.type AS related_type,
    r.related AS related_role, read_time(r.attributes.createdAt) AS rel_created_at,
    read_time(r.attributes.updatedAt) AS rel_updated_at, read_integer(r.attributes.version) AS rel_version,
    r.attributes.volume AS rel_volume, r.attributes.name AS rel_name, r.attributes.fileName AS rel_file_name
FROM manga_docs, unnest(relationships) WITH ORDINALITY AS entries(r, place) WHERE id <> ''
