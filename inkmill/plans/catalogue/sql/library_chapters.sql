WITH readable AS (
    FROM chapters WHERE mangaId IN (SELECT id FROM works) AND attributes.translatedLanguage IN ('vi', 'en')
    QUALIFY rank() OVER (PARTITION BY mangaId, chapter_id ORDER BY _id DESC) = 1
), manifests AS (
    SELECT source_id AS chapter_id, doc ->> '$.chapter.data[*]' AS files,
        (doc ->> 'baseUrl') || '/data/' || (doc ->> '$.chapter.hash') || '/' AS folder
    FROM fetches WHERE kind = 'images' AND (doc ->> 'result') = 'ok'
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY recency) = 1
)
SELECT mangaId AS manga_id, chapter_id, coalesce(attributes.chapter, '') AS chapter,
    coalesce(attributes.title, '') AS title, attributes.translatedLanguage AS language,
    strftime(read_time(attributes.publishAt), '%Y-%m-%d %H:%M:%S') AS published_at,
    nullif(len(files), 0)::INT AS total_pages,
    folder || files[1] AS first_page_url, folder || files[-1] AS last_page_url
FROM readable LEFT JOIN manifests USING (chapter_id)
