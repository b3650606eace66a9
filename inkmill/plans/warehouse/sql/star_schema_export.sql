WITH m AS (FROM manga_docs WHERE id <> ''), c AS (FROM chapter_docs WHERE mangaId <> ''),
people AS (SELECT data.attributes AS a FROM creator_docs WHERE data.id <> ''),
teams AS (SELECT data.attributes AS a FROM group_docs WHERE data.id <> '')
SELECT 'dim_manga' AS table_name, count(*) AS row_count FROM m
UNION ALL SELECT 'dim_creator', count(*) FROM people
UNION ALL SELECT 'dim_group', count(*) FROM teams
UNION ALL SELECT 'dim_tag', count(*) FROM tag_docs
UNION ALL SELECT 'fact_chapters', count(*) FROM c
UNION ALL SELECT 'fact_statistics', count(statistics) FROM stat_docs WHERE mangaId <> ''
UNION ALL SELECT 'fact_manga_trends', count(*) FROM snapshots
UNION ALL SELECT 'bridge_manga_creator', count(*) FROM m, unnest(relationships) t(r)
    WHERE r.type IN ('author', 'artist')
UNION ALL SELECT 'bridge_manga_cover', count(*) FROM m, unnest(relationships) t(r) WHERE r.type = 'cover_art'
UNION ALL SELECT 'bridge_manga_tag', count(*) FROM m, unnest(attributes.tags) t(r) WHERE r.id <> ''
UNION ALL SELECT 'bridge_manga_related', count(*) FROM related_docs, unnest(relationships)
UNION ALL SELECT 'bridge_chapter_group', count(*) FROM c, unnest(relationships) t(r)
    WHERE r.type = 'scanlation_group' AND r.id <> ''
UNION ALL SELECT 'bridge_creator_biography', count(*) FROM people, unnest(map_keys(a.biography))
UNION ALL SELECT 'bridge_tag_name', count(*) FROM tag_docs, unnest(map_keys(attributes.name))
UNION ALL SELECT 'bridge_group_altname', count(*) FROM teams, unnest(a.altNames) t(n), unnest(map_keys(n))
UNION ALL SELECT 'bridge_group_language', count(*) FROM teams, unnest(a.focusedLanguages)
