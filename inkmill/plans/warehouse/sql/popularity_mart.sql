WITH figures AS (
    SELECT mangaId AS id, avg(read_number(statistics.rating.average)) AS rating,
        avg(read_number(statistics.rating.bayesian)) AS bayesian,
        sum(read_integer(statistics.follows))::BIGINT AS follows,
        avg(read_integer(statistics.comments.repliesCount)) AS replies
    FROM stat_docs GROUP BY 1
), rhythm AS (
    SELECT mangaId AS id, count(DISTINCT chapter_id) AS released,
        min(read_time(attributes.publishAt)) AS first_at, max(read_time(attributes.publishAt)) AS last_at
    FROM chapters GROUP BY 1
), tag_names AS (
    SELECT id, string_agg(word, ', ' ORDER BY word) AS tags_list
    FROM (SELECT id, unnest(attributes.tags).id AS tag_id FROM manga_docs)
    JOIN (SELECT _id AS tag_id, nullif(attributes.name['en'], '') AS word FROM tag_docs) USING (tag_id)
    GROUP BY 1
), relations AS (
    SELECT _id AS id, count(DISTINCT nullif(r.id, '')) AS targets,
        string_agg(nullif(r.related, ''), ', ' ORDER BY r.related) AS related_types
    FROM related_docs, unnest(relationships) AS entries(r) GROUP BY 1
)
SELECT _id AS doc_id, id AS manga_id, a.title['en'] AS title_en, read_integer(a.year) AS year, a.status,
    a.publicationDemographic AS demographic, a.contentRating AS content_rating,
    a.originalLanguage AS original_language, read_time(a.createdAt) AS manga_created_at,
    read_time(a.updatedAt) AS manga_updated_at, coalesce(rating, 0) AS avg_rating,
    coalesce(bayesian, 0) AS avg_bayesian_rating, coalesce(follows, 0) AS total_follows,
    coalesce(replies, 0) AS avg_comments_replies, coalesce(released, 0) AS num_chapters,
    first_at AS first_chapter_publish_date, last_at AS last_chapter_publish_date,
    coalesce((last_at::DATE - first_at::DATE) / released, 0) AS avg_days_between_chapters, tags_list,
    coalesce(targets, 0) AS num_related_manga, related_types
FROM (SELECT _id, id, attributes AS a FROM manga_docs WHERE id <> '')
LEFT JOIN figures USING (id) LEFT JOIN rhythm USING (id)
LEFT JOIN tag_names USING (id) LEFT JOIN relations USING (id)
