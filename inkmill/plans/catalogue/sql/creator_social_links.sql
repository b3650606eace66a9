SELECT creator_id, platform, url
FROM (SELECT data.id AS creator_id, unnest(data.attributes) FROM creators)
UNPIVOT (url FOR platform IN (
    twitter, pixiv, naver, website, youtube, weibo, tumblr, nicoVideo, booth, fanBox, fantia, melonBook,
    namicomi, skeb
))
WHERE url <> ''
