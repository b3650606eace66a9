WITH elements AS (
    SELECT listing_id, fetched_at, place, t ->> 'id' AS tag_id, t -> 'attributes' AS a,
        t ->> '$.attributes.version' AS written_version
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM tag_listings WHERE http_code = 200),
        unnest(json_extract(doc, '$.data[*]')) WITH ORDINALITY AS entries(t, place)
    WHERE json_type(t, '$.id') = 'VARCHAR' AND (t ->> 'id') <> ''
    QUALIFY rank() OVER (ORDER BY fetched_at, listing_id) = 1
)
SELECT tag_id, a ->> '$.name.en' AS name_en, a ->> '$.description.en' AS description_en, a ->> 'group' AS tag_group,
    read_integer(written_version) AS version,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(a, '$.name'))), ','), '') AS languages,
    listing_id, fetched_at
FROM elements QUALIFY rank() OVER (PARTITION BY tag_id ORDER BY place) = 1
