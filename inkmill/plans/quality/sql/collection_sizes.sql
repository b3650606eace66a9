SELECT 'manga_docs' AS collection, count(*) AS row_count FROM manga_docs
UNION ALL SELECT 'chapter_docs', count(*) FROM chapter_docs
UNION ALL SELECT 'stat_docs', count(*) FROM stat_docs
UNION ALL SELECT 'related_docs', count(*) FROM related_docs
UNION ALL SELECT 'tag_docs', count(*) FROM tag_docs
UNION ALL SELECT 'creator_docs', count(*) FROM creator_docs
UNION ALL SELECT 'cover_docs', count(*) FROM cover_docs
UNION ALL SELECT 'group_docs', count(*) FROM group_docs
UNION ALL SELECT 'source_records', count(*) FROM source_records
UNION ALL SELECT 'fetch_log', count(*) FROM fetch_log
UNION ALL SELECT 'video_searches', count(*) FROM video_searches
UNION ALL SELECT 'video_details', count(*) FROM video_details
UNION ALL SELECT 'tag_listings', count(*) FROM tag_listings
UNION ALL SELECT 'reader_scores', count(*) FROM reader_scores
