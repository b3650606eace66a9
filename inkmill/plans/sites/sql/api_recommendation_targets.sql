WITH listed AS (
    SELECT fetch_id, place, source_id, r ->> '$.entry[0].mal_id' AS stated,
        [nullif(regexp_extract(t, '/manga/([0-9]+)', 1), '')
            FOR t IN json_extract_string(r, ['$.entry[0].url', '$.url', '$.recommendation_url', '$.href', '$'])
        ] AS ids
    FROM fetches, unnest(json_extract(doc, '$.data[*]')) WITH ORDINALITY AS entries(r, place)
    WHERE kind = 'api_recs'
)
SELECT fetch_id, place::INT AS position, source_id,
    coalesce(stated, ids[1], ids[2], ids[3], ids[4], ids[5]) AS rec_manga_id,
    CASE WHEN coalesce(stated, ids[1]) IS NOT NULL THEN 'entry'
        WHEN coalesce(ids[2], ids[3], ids[4]) IS NOT NULL THEN 'link'
        WHEN ids[5] IS NOT NULL THEN 'text' ELSE 'none' END AS found_in
FROM listed
