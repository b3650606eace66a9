WITH titles AS (
    SELECT id, collapsed(raw) AS title, min(place) AS first_place
    FROM works, unnest(
        flatten([[m['en'], m['vi']] FOR m IN list_prepend(attributes.title, attributes.altTitles)])
    ) WITH ORDINALITY AS entries(raw, place)
    GROUP BY ALL
)
SELECT id AS manga_id, (rank() OVER (PARTITION BY id ORDER BY first_place))::INT AS position, title,
    title || ' manga' AS query
FROM titles WHERE title <> ''
