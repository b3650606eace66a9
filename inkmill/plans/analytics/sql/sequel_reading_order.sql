WITH RECURSIVE steps AS (
    SELECT DISTINCT if(r.related = 'sequel', _id, r.id) AS earlier, if(r.related = 'sequel', r.id, _id) AS later
    FROM related_docs, unnest(relationships) t(r)
    WHERE r.type = 'manga' AND r.id NOT IN ('', _id) AND r.related IN ('sequel', 'prequel')
), paths(manga_id, visited) AS (
    SELECT earlier, [earlier] FROM steps WHERE earlier NOT IN (SELECT later FROM steps)
    UNION SELECT later, list_append(visited, later) FROM paths JOIN steps ON earlier = manga_id
    WHERE NOT list_contains(visited, later)
)
SELECT manga_id, visited[1] AS start_id, (len(visited) - 1)::INT AS depth
FROM (SELECT earlier AS manga_id FROM steps UNION SELECT later FROM steps) LEFT JOIN paths USING (manga_id)
QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY depth, start_id) = 1
