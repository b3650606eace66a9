SELECT m._id AS doc_id, place::INT AS position, m.id AS manga_id, tag.id AS tag_id,
    tag.attributes.name['en'] AS tag_name_en, tag.attributes.group AS tag_group,
    t._id IS NOT NULL AS known, t.attributes.name['en'] AS dim_name_en
FROM (FROM manga_docs, unnest(attributes.tags) WITH ORDINALITY AS entries(tag, place)) m
LEFT JOIN tag_docs t ON t._id = tag.id
WHERE m.id <> '' AND tag.id <> ''
