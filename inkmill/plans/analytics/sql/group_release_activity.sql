WITH releases AS (
    SELECT DISTINCT r.id AS group_id, year(published) AS year, chapter_id, mangaId,
        read_integer(attributes.pages) AS pages, attributes.translatedLanguage AS language
    FROM (
        SELECT *, read_time(attributes.publishAt) AS published FROM chapters
        WHERE mangaId <> '' AND published < '2025-09-01'
        QUALIFY rank() OVER (PARTITION BY chapter_id ORDER BY _id DESC) = 1
    ), unnest(relationships) t(r)
    WHERE r.type = 'scanlation_group' AND r.id <> ''
), languages AS (
    SELECT group_id, year, language AS main_language FROM releases WHERE language <> '' GROUP BY 1, 2, 3
    QUALIFY rank() OVER (PARTITION BY group_id, year ORDER BY count(*) DESC, language) = 1
), named AS (
    SELECT data.id AS group_id, arg_max_null(data.attributes.name, _id) AS group_name FROM group_docs GROUP BY 1
)
SELECT group_id, year::INT AS year, group_name, count(*) AS chapters, count(DISTINCT mangaId) AS works,
    coalesce(sum(pages), 0)::BIGINT AS pages, main_language
FROM releases LEFT JOIN languages USING (group_id, year) LEFT JOIN named USING (group_id) GROUP BY ALL
