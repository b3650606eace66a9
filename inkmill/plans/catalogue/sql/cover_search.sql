WITH covers AS (
    SELECT data.id AS cover_id, [r.id FOR r IN data.relationships IF r.type = 'manga'][1] AS manga_id,
        data.attributes.locale, data.attributes.volume, read_time(data.attributes.createdAt) AS created_at,
        'https://uploads.example/covers/' || manga_id || '/' || nullif(data.attributes.fileName, '')
            AS cover_url
    FROM cover_docs WHERE data.id <> '' QUALIFY rank() OVER (PARTITION BY data.id ORDER BY _id DESC) = 1
)
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, cover_id))::INT AS position, *
FROM covers
WHERE locale IN ('ja', 'ko') AND manga_id IN (SELECT id FROM works WHERE attributes.status = 'ongoing')
QUALIFY position <= 100
