SELECT DISTINCT if(source = 'mal_api', 'mal', source) AS site,
    coalesce(nullif(r.id, ''), r.slug) AS target_id, site || '_' || target_id AS record_key
FROM source_records, unnest(recommendations) t(r) WHERE target_id <> ''
