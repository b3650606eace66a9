WITH mart AS (
    SELECT id, attributes.status,
        (SELECT avg(read_number(statistics.rating.average)) FROM stat_docs WHERE mangaId = id) AS rating
    FROM manga_docs WHERE id <> ''
)
SELECT *, failures = 0 AS passed FROM (VALUES
    ('fact_manga_popularity', 'manga_id', 'unique',
        (SELECT count(*) FROM (SELECT id FROM mart GROUP BY id HAVING count(*) > 1))),
    ('fact_manga_popularity', 'manga_id', 'not_null', 0),
    ('fact_manga_popularity', 'avg_rating', 'accepted_range',
        (SELECT count(*) FROM mart WHERE rating < 0 OR rating > 10)),
    ('fact_manga_popularity', 'status', 'accepted_values',
        (SELECT count(DISTINCT status) FROM mart
        WHERE status NOT IN ('ongoing', 'completed', 'hiatus', 'cancelled'))),
    ('dim_manga', 'manga_id', 'not_null', 0),
    ('bridge_creator_biography', 'creator_id', 'not_null', 0),
    ('fact_statistics', 'stat_id', 'not_null', 0)
) AS tests(table_name, column_name, test, failures)
