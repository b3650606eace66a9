WITH states AS (
    SELECT id AS manga_id, read_time(attributes.updatedAt) AS valid_from, attributes.title['en'] AS title_en,
        attributes.status AS status, attributes.contentRating AS content_rating,
        to_json([title_en, status, content_rating]) AS state
    FROM manga_docs WHERE id <> '' AND valid_from IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY id, valid_from ORDER BY _id DESC) = 1
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY manga_id ORDER BY valid_from)
)
SELECT manga_id, (row_number() OVER history)::INT AS version_number, title_en, status, content_rating,
    valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY manga_id ORDER BY valid_from)
