"""Expected headers of the exported CSV tables. Downstream loaders depend on the column names and order."""

_WORK_COLUMNS = """title_en title_ja year status demographic content_rating original_language created_at updated_at is_locked
    last_chapter last_volume latest_uploaded_chapter version state chapter_numbers_reset_on_new_volume"""
_CHAPTER_COLUMNS = """manga_id volume chapter title translated_language external_url is_unavailable publish_at readable_at
    created_at updated_at pages version fetched_at"""
_GROUP_COLUMNS = """name locked website irc_server irc_channel discord contact_email description twitter manga_updates official
    verified inactive publish_delay created_at updated_at version"""
_STATISTICS_COLUMNS = """stat_id manga_id snapshot_time fetched_at source follows rating_avg rating_bayesian
    unavailable_chapters_count"""
_RELATED_COLUMNS = "related_group_id fetched_at entity_id entity_type relation_type"

_COMMON_HEADERS = {
    "dim_tag": "tag_id group version name_en",
    "bridge_manga_tag": "manga_id tag_id tag_name_en tag_group",
    "bridge_creator_biography": "creator_id lang_code biography",
    "bridge_tag_name": "tag_id lang_code tag_name",
    "bridge_group_altname": "group_id lang_code alt_name",
    "bridge_group_language": "group_id lang_code",
}

STAR_HEADERS = _COMMON_HEADERS | {
    "dim_manga": f"manga_id {_WORK_COLUMNS}",
    "dim_creator": """creator_id name twitter pixiv naver website youtube weibo tumblr nicoVideo booth fanBox fantia
        melonBook namicomi skeb created_at updated_at version""",
    "dim_group": f"group_id {_GROUP_COLUMNS}",
    "fact_chapters": f"chapter_id {_CHAPTER_COLUMNS}",
    "fact_statistics": f"{_STATISTICS_COLUMNS} comments_thread_id comments_replies_count",
    "fact_manga_trends": "manga_id snapshot_time fetched_at follows rating_avg rating_bayesian",
    "bridge_manga_creator": "manga_id creator_id role created_at updated_at",
    "bridge_manga_cover": "manga_id cover_id created_at updated_at",
    "bridge_chapter_group": "chapter_id group_id created_at updated_at",
    "bridge_manga_related": _RELATED_COLUMNS,
}

WIDE_HEADERS = _COMMON_HEADERS | {
    "dim_manga": f"manga_id type {_WORK_COLUMNS}",
    "dim_creator": """creator_id type name created_at updated_at version image_url booth fanBox fantia melonBook
        namicomi naver nicoVideo pixiv skeb tumblr twitter website weibo youtube""",
    "dim_group": f"group_id type {_GROUP_COLUMNS}",
    "dim_cover_art": "cover_id type description file_name locale volume created_at updated_at version",
    "dim_chapter": f"chapter_id type {_CHAPTER_COLUMNS}",
    "fact_statistics": _STATISTICS_COLUMNS,
    "fact_statistics_comments": "stat_id thread_id replies_count",
    "bridge_manga_alttitle": "manga_id lang_code alt_title",
    "bridge_manga_description": "manga_id lang_code description",
    "bridge_manga_links": "manga_id link_type url",
    "bridge_manga_relationship": """manga_id related_id related_type related_role rel_created_at rel_updated_at
        rel_version rel_volume rel_name rel_file_name""",
    "bridge_creator_relationship": "creator_id related_id related_type",
    "bridge_cover_relationship": "cover_id related_id related_type",
    "bridge_chapter_relationship": "chapter_id related_id related_type",
    "bridge_group_relationship": "group_id related_id related_type",
    "bridge_tag_description": "tag_id lang_code description",
    "bridge_related": _RELATED_COLUMNS,
}
