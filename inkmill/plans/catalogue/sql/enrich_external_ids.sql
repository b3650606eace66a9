SELECT _id AS doc_id, id AS manga_id, attributes.links['al'] AS al_id, attributes.links['ap'] AS ap_slug,
    attributes.links['mu'] AS mu_id, attributes.links['mal'] AS mal_id,
    coalesce(list_has_any(map_keys(attributes.links), ['al', 'ap', 'mu', 'mal']), false) AS updated
FROM manga_docs
