-- Per table, whether each of its rows has all its leading values.
WITH tables(table_name, complete) AS (
    SELECT 'dim_manga', list(id || type || attributes.title['en'] NOTNULL) FROM manga_docs
    UNION ALL SELECT 'dim_creator', list(data.id || data.type || data.attributes.name NOTNULL)
        FROM creator_docs
    UNION ALL SELECT 'dim_group', list(data.id || data.type || data.attributes.name NOTNULL) FROM group_docs
    UNION ALL SELECT 'dim_cover_art', list(data.id || data.type || data.attributes.description NOTNULL)
        FROM cover_docs
    UNION ALL SELECT 'dim_chapter', list(type || mangaId NOTNULL) FROM chapter_docs
    UNION ALL SELECT 'dim_tag', list(attributes.group || attributes.version NOTNULL) FROM tag_docs
    UNION ALL SELECT 'fact_statistics', list(mangaId || snapshotTime NOTNULL) FROM stat_docs
    UNION ALL SELECT 'fact_statistics_comments', list(c.threadId || c.repliesCount NOTNULL)
        FROM (SELECT statistics.comments AS c FROM stat_docs) WHERE c NOTNULL
    UNION ALL SELECT 'bridge_manga_alttitle', list(id || v NOTNULL)
        FROM manga_docs, unnest(attributes.altTitles) t(m), unnest(map_values(m)) u(v)
    UNION ALL SELECT 'bridge_manga_description', list(id || v NOTNULL)
        FROM manga_docs, unnest(map_values(attributes.description)) u(v)
    UNION ALL SELECT 'bridge_manga_links', list(id || v NOTNULL)
        FROM manga_docs, unnest(map_values(attributes.links)) u(v)
    UNION ALL SELECT 'bridge_creator_biography', list(data.id || v NOTNULL)
        FROM creator_docs, unnest(map_values(data.attributes.biography)) u(v)
    UNION ALL SELECT 'bridge_tag_name', list(v NOTNULL)
        FROM tag_docs, unnest(map_values(attributes.name)) u(v)
    UNION ALL SELECT 'bridge_tag_description', list(v NOTNULL)
        FROM tag_docs, unnest(map_values(attributes.description)) u(v)
    UNION ALL SELECT 'bridge_group_altname', list(data.id || v NOTNULL)
        FROM group_docs, unnest(data.attributes.altNames) t(m), unnest(map_values(m)) u(v)
    UNION ALL SELECT 'bridge_manga_relationship', list(id || r.id || r.type NOTNULL)
        FROM manga_docs, unnest(relationships) t(r)
    UNION ALL SELECT 'bridge_creator_relationship', list(data.id || r.id || r.type NOTNULL)
        FROM creator_docs, unnest(data.relationships) t(r)
    UNION ALL SELECT 'bridge_cover_relationship', list(data.id || r.id || r.type NOTNULL)
        FROM cover_docs, unnest(data.relationships) t(r)
    UNION ALL SELECT 'bridge_group_relationship', list(data.id || r.id || r.type NOTNULL)
        FROM group_docs, unnest(data.relationships) t(r)
    UNION ALL SELECT 'bridge_chapter_relationship', list(r.id || r.type NOTNULL)
        FROM chapter_docs, unnest(relationships) t(r)
    UNION ALL SELECT 'bridge_manga_tag', list(id || r.id || r.attributes.name['en'] NOTNULL)
        FROM manga_docs, unnest(attributes.tags) t(r)
    UNION ALL SELECT 'bridge_group_language', list(data.id || v NOTNULL)
        FROM group_docs, unnest(data.attributes.focusedLanguages) t(v)
    UNION ALL SELECT 'bridge_related', list(fetched_at || r.id NOTNULL)
        FROM related_docs, unnest(relationships) t(r)
)
SELECT table_name, coalesce(len([1 FOR filled IN complete IF filled]), 0) AS rows_written,
    coalesce(len(complete), 0) - rows_written AS rows_dropped
FROM tables
