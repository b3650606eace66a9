WITH m AS (FROM manga_docs WHERE id <> ''), c AS (FROM chapters WHERE mangaId <> ''),
people AS (SELECT data.id AS id, data.attributes AS a FROM creator_docs WHERE data.id <> ''),
teams AS (SELECT data.id AS id, data.attributes AS a FROM group_docs WHERE data.id <> ''),
tables(table_name, key_column, keys) AS (
    SELECT 'dim_manga', 'manga_id', list(id) FROM m
    UNION ALL SELECT 'fact_manga_popularity', 'manga_id', list(id) FROM m
    UNION ALL SELECT 'dim_creator', 'creator_id', list(id) FROM people
    UNION ALL SELECT 'dim_group', 'group_id', list(id) FROM teams
    UNION ALL SELECT 'dim_tag', 'tag_id', list(_id) FROM tag_docs
    UNION ALL SELECT 'fact_chapters', 'manga_id', list(mangaId) FROM c
    UNION ALL SELECT 'fact_statistics', 'manga_id', list(mangaId) FROM stat_docs
        WHERE mangaId <> '' AND statistics IS NOT NULL
    UNION ALL SELECT 'fact_manga_trends', 'manga_id', list(manga_id) FROM snapshots
    UNION ALL SELECT 'bridge_manga_creator', 'manga_id', list(m.id) FROM m, unnest(relationships) t(r)
        WHERE r.type IN ('author', 'artist')
    UNION ALL SELECT 'bridge_manga_cover', 'manga_id', list(m.id) FROM m, unnest(relationships) t(r)
        WHERE r.type = 'cover_art'
    UNION ALL SELECT 'bridge_manga_tag', 'manga_id', list(m.id) FROM m, unnest(attributes.tags) t(r) WHERE r.id <> ''
    UNION ALL SELECT 'bridge_manga_related', 'related_group_id', list(_id) FROM related_docs, unnest(relationships)
    UNION ALL SELECT 'bridge_chapter_group', 'chapter_id', list(chapter_id) FROM c, unnest(relationships) t(r)
        WHERE r.type = 'scanlation_group' AND r.id <> ''
    UNION ALL SELECT 'bridge_creator_biography', 'creator_id', list(id) FROM people, unnest(map_keys(a.biography))
    UNION ALL SELECT 'bridge_tag_name', 'tag_id', list(_id) FROM tag_docs, unnest(map_keys(attributes.name))
    UNION ALL SELECT 'bridge_group_altname', 'group_id', list(id)
        FROM teams, unnest(a.altNames) t(n), unnest(map_keys(n))
    UNION ALL SELECT 'bridge_group_language', 'group_id', list(id) FROM teams, unnest(a.focusedLanguages)
),
counts AS (SELECT table_name, count(*) AS n FROM (SELECT table_name, unnest(keys) AS key FROM tables) GROUP BY 1, key)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
    coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT table_name, key_column FROM tables) LEFT JOIN counts USING (table_name) GROUP BY 1, 2
