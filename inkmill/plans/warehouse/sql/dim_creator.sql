SELECT _id AS doc_id, data.id AS creator_id, data.type, a.name, a.imageUrl AS image_url, a.twitter, a.pixiv,
    a.naver, a.website, a.youtube, a.weibo, a.tumblr, a.nicoVideo AS nico_video, a.booth, a.fanBox AS fan_box,
    a.fantia, a.melonBook AS melon_book, a.namicomi, a.skeb, read_time(a.createdAt) AS created_at,
    read_time(a.updatedAt) AS updated_at, read_integer(a.version) AS version
FROM (SELECT *, data.attributes AS a FROM creator_docs WHERE data.id <> '')
