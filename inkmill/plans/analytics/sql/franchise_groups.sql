WITH RECURSIVE links AS (
    SELECT _id AS one, r.id AS other FROM related_docs, unnest(relationships) t(r)
    WHERE r.type = 'manga' AND r.id <> ''
), both_ways AS (FROM links UNION SELECT other, one FROM links),
reaches(manga_id, reached) AS (
    SELECT _id, _id FROM (SELECT _id FROM related_docs UNION SELECT other FROM links)
    UNION SELECT other, reached FROM reaches JOIN both_ways ON one = manga_id WHERE reached < other
)
SELECT *, count(*) OVER (PARTITION BY franchise_id) AS franchise_size
FROM (SELECT manga_id, min(reached) AS franchise_id FROM reaches GROUP BY 1)
