WITH listed AS (
    SELECT id, [
        nullif(collapsed(raw), '')
        FOR raw IN flatten([[m['en'], m['vi']] FOR m IN list_prepend(attributes.title, attributes.altTitles)])
    ] AS titles, coalesce(titles[1], titles[2], id) AS title
    FROM works
)
SELECT id AS manga_id, title,
    coalesce(array_to_string([t FOR t, i IN titles IF t <> title AND list_position(titles, t) = i], chr(10)), '')
        AS other_titles
FROM listed
