WITH covers AS (
    FROM cover_docs WHERE data.id <> '' QUALIFY rank() OVER (PARTITION BY data.id ORDER BY _id DESC) = 1
), targets(is_cover, target, label) AS (
    SELECT false, data.id, nullif(data.attributes.name, '') FROM creators
    UNION ALL SELECT true, data.id, nullif(data.attributes.fileName, '') FROM covers
), links AS (
    SELECT id, r.type AS kind, r.id AS linked, min(place) AS place
    FROM works, unnest(relationships) WITH ORDINALITY AS entries(r, place)
    WHERE r.type IN ('author', 'artist', 'cover_art') AND r.id <> '' GROUP BY ALL
), gathered AS (
    SELECT id, count(*) - count(target) AS unresolved,
        string_agg(linked, ',' ORDER BY place) FILTER (kind = 'author') AS author_ids,
        string_agg(label, '; ' ORDER BY place) FILTER (kind = 'author') AS authors,
        string_agg(linked, ',' ORDER BY place) FILTER (kind = 'artist') AS artist_ids,
        string_agg(label, '; ' ORDER BY place) FILTER (kind = 'artist') AS artists,
        first(linked ORDER BY place) FILTER (kind = 'cover_art') AS cover_id,
        first(label ORDER BY place) FILTER (kind = 'cover_art') AS file_name
    FROM links LEFT JOIN targets ON target = linked AND is_cover = (kind = 'cover_art') GROUP BY id
)
SELECT id AS manga_id, attributes.title['en'] AS title_en, attributes.description['en'] AS description_en,
    attributes.status, attributes.contentRating AS content_rating, read_integer(attributes.year) AS year,
    coalesce(author_ids, '') AS author_ids, coalesce(authors, '') AS authors,
    coalesce(artist_ids, '') AS artist_ids, coalesce(artists, '') AS artists, cover_id,
    'https://uploads.example/covers/' || id || '/' || file_name AS cover_url, coalesce(unresolved, 0) AS unresolved
FROM works LEFT JOIN gathered USING (id)
