SELECT _id || '-copy' AS doc_id, id AS manga_id, attributes.title['en'] AS title_en,
    attributes.title['ja'] AS title_ja, attributes.description['en'] AS description_en, attributes.year,
    coalesce(len(attributes.altTitles), 0) AS alt_titles, coalesce(len(attributes.tags), 0) AS tags,
    coalesce(len(relationships), 0) AS relationships
FROM manga_docs
