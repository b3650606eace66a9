WITH harvested(phase, entity_id) AS (
    SELECT CASE WHEN r.type = 'cover_art' THEN 'cover_arts' WHEN r.type = 'scanlation_group' THEN 'groups'
        WHEN r.type IN ('author', 'artist') THEN 'creators' END, r.id
    FROM related_docs, unnest(relationships) t(r)
    UNION SELECT 'groups', r.id FROM chapter_docs, unnest(relationships) t(r) WHERE r.type = 'scanlation_group'
    EXCEPT SELECT 'cover_arts', _id FROM cover_docs
    EXCEPT SELECT 'creators', _id FROM creator_docs
    EXCEPT SELECT 'groups', _id FROM group_docs
)
SELECT *, row_number() OVER (PARTITION BY phase ORDER BY entity_id) AS position,
    (position + 99) // 100 AS batch, (count(*) OVER (PARTITION BY phase) + 99) // 100 AS total_batches
FROM harvested WHERE phase IS NOT NULL AND entity_id <> ''
