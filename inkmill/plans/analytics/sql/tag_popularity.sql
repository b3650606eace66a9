WITH tagged AS (SELECT DISTINCT id AS manga_id, attributes.status, unnest(attributes.tags).id AS _id FROM works),
released AS (SELECT mangaId AS manga_id, count(DISTINCT chapter_id) AS total FROM chapters GROUP BY 1)
SELECT _id AS tag_id, attributes.name['en'] AS name_en, attributes.group AS tag_group,
    count(manga_id) AS works, count(*) FILTER (status = 'completed') AS completed_works,
    coalesce(sum(follows), 0)::BIGINT AS total_follows,
    sum(rating_avg::DECIMAL(28, 12))::DOUBLE / count(rating_avg) AS avg_rating,
    coalesce(sum(total), 0)::BIGINT AS total_chapters
FROM tag_docs LEFT JOIN tagged USING (_id) LEFT JOIN last_snapshots USING (manga_id)
LEFT JOIN released USING (manga_id) GROUP BY ALL
