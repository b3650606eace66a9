WITH harvested(phase, entity_id) AS (
    SELECT CASE WHEN r.type = 'cover_art' THEN 'cover_arts' WHEN r.type = 'scanlation_group' THEN 'groups'
        WHEN r.type IN ('author', 'artist') THEN 'creators' END, r.id
    FROM related_docs, unnest(relationships) t(r)
    UNION SELECT 'groups', r.id
    FROM chapter_docs, unnest(relationships) t(r) WHERE r.type = 'scanlation_group'
), known(phase, entity_id, outcome) AS (
    SELECT 'cover_arts', _id, 'skipped' FROM cover_docs
    UNION ALL SELECT 'creators', _id, 'skipped' FROM creator_docs
    UNION ALL SELECT 'groups', _id, 'skipped' FROM group_docs
), answers AS (
    SELECT CASE kind WHEN 'cover' THEN 'cover_arts' WHEN 'author' THEN 'creators' ELSE 'groups' END AS phase,
        source_id AS entity_id, fetch_id,
        doc ->> if(kind = 'cover', '$.data.attributes.fileName', '$.data.attributes.name') AS label
    FROM fetches WHERE kind IN ('cover', 'author', 'group') AND doc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY kind, source_id ORDER BY recency) = 1
)
SELECT phase, entity_id, coalesce(outcome, if(fetch_id IS NULL, 'error', 'processed')) AS outcome,
    fetch_id, label
FROM harvested LEFT JOIN known USING (phase, entity_id)
LEFT JOIN (FROM answers ANTI JOIN known USING (phase, entity_id)) USING (phase, entity_id)
WHERE phase IS NOT NULL AND entity_id <> ''
