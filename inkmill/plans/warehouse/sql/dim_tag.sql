WITH languages AS (
    SELECT _id, unnest(map_keys(attributes.name)) AS code FROM tag_docs
    UNION SELECT _id, unnest(map_keys(attributes.description)) FROM tag_docs
)
SELECT _id AS tag_id, coalesce(code, '') AS lang_code, attributes.group AS tag_group,
    read_integer(attributes.version) AS version, attributes.name['en'] AS name_en,
    attributes.name[code] AS tag_name, attributes.description[code] AS description
FROM tag_docs LEFT JOIN languages USING (_id)
