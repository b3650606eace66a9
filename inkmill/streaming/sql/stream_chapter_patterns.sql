SELECT mangaId AS manga_id, count(DISTINCT chapter_id) AS num_chapters,
    min(read_time(attributes.publishAt)) AS first_publish_at,
    max(read_time(attributes.publishAt)) AS last_publish_at,
    coalesce((last_publish_at::DATE - first_publish_at::DATE) / num_chapters, 0) AS avg_days_between_chapters
FROM chapters WHERE mangaId <> '' GROUP BY 1
