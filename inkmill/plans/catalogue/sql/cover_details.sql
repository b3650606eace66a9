WITH records AS (
    SELECT data.id AS cover_id, data.attributes.fileName AS file_name, data.relationships
    FROM cover_docs WHERE data.id <> '' QUALIFY rank() OVER (PARTITION BY data.id ORDER BY _id DESC) = 1
), links AS (
    SELECT cover_id, r.id AS linked, min(place) AS place
    FROM records, unnest(relationships) WITH ORDINALITY AS entries(r, place)
    WHERE r.type = 'manga' AND r.id <> '' GROUP BY ALL
)
SELECT cover_id, file_name, coalesce(string_agg(linked, ',' ORDER BY place), '') AS manga_ids,
    coalesce(string_agg(nullif(attributes.title['en'], ''), '; ' ORDER BY place), '') AS work_titles,
    count(linked) - count(id) AS unresolved
FROM records LEFT JOIN links USING (cover_id) LEFT JOIN works ON id = linked GROUP BY ALL
