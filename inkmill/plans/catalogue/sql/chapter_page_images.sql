WITH readable AS (
    FROM chapters WHERE mangaId <> '' AND attributes.translatedLanguage IN ('vi', 'en')
    QUALIFY rank() OVER (PARTITION BY chapter_id ORDER BY _id DESC) = 1
), manifests AS (
    SELECT source_id AS chapter_id, doc, doc ->> '$.chapter.data[*]' AS files
    FROM fetches WHERE kind = 'images' AND (doc ->> 'result') = 'ok'
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY recency) = 1
)
SELECT chapter_id, place::INT AS page_number, mangaId AS manga_id, attributes.translatedLanguage AS language,
    len(files)::INT AS total_pages,
    (doc ->> 'baseUrl') || '/data/' || (doc ->> '$.chapter.hash') || '/' || file AS page_url
FROM readable JOIN manifests USING (chapter_id), unnest(files) WITH ORDINALITY AS entries(file, place)
