WITH candidates AS (SELECT id, min(_id) AS first_id FROM manga_docs WHERE trimmed(id) <> '' GROUP BY id),
pending AS (
    SELECT 'statistics' AS phase, * FROM candidates ANTI JOIN stat_docs ON mangaId = id
    UNION ALL SELECT 'chapters', * FROM candidates c ANTI JOIN chapter_docs ON mangaId = c.id
    UNION ALL SELECT 'related', * FROM candidates ANTI JOIN related_docs ON _id = id
)
SELECT phase, id AS manga_id, row_number() OVER (PARTITION BY phase ORDER BY first_id) AS position,
    (position + 99) // 100 AS batch, (count(*) OVER (PARTITION BY phase) + 99) // 100 AS total_batches
FROM pending
