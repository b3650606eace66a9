SELECT _id AS doc_id, e.key AS lang_code, data.id AS creator_id, e.value AS biography,
    coalesce(trim(replace(regexp_replace(e.value, '\r\n|[^ -~]', ' ', 'g'), '"', '""')), '') AS csv_text
FROM creator_docs, unnest(map_entries(data.attributes.biography)) AS entries(e) WHERE data.id <> ''
