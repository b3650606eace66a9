SELECT _id AS related_group_id, place::INT AS position, read_time(fetched_at) AS fetched_at,
    r.id AS entity_id, r.type AS entity_type, r.related AS relation_type
FROM related_docs, unnest(relationships) WITH ORDINALITY AS entries(r, place)
