WITH closing AS (
    SELECT manga_id, date_trunc('week', snapshot_time)::DATE AS week_start, follows
    FROM snapshots WHERE follows IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY manga_id, week_start ORDER BY snapshot_time DESC, stat_id DESC) = 1
), gains AS (
    SELECT this.*, this.follows - earlier.follows AS gain
    FROM closing this JOIN closing earlier
        ON this.manga_id = earlier.manga_id AND this.week_start = earlier.week_start + 7
)
SELECT week_start, (rank() OVER (PARTITION BY week_start ORDER BY gain DESC, manga_id))::INT AS position,
    manga_id, attributes.title['en'] AS title_en, follows, gain
FROM gains LEFT JOIN works ON id = manga_id WHERE gain > 0 QUALIFY position <= 10
