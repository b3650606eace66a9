SELECT _id AS doc_id, data.id AS cover_id, data.type,
    [r.id FOR r IN data.relationships IF r.type = 'manga'][1] AS manga_id,
    [r.id FOR r IN data.relationships IF r.type = 'user'][1] AS uploader_id,
    a.description, a.fileName AS file_name, a.locale, a.volume, read_time(a.createdAt) AS created_at,
    read_time(a.updatedAt) AS updated_at, read_integer(a.version) AS version
FROM (SELECT *, data.attributes AS a FROM cover_docs WHERE data.id <> '')
