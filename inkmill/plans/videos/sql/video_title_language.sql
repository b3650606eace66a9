SELECT detail_id, video_id, snippet.title AS title, CASE
    WHEN coalesce(title, '') = '' THEN NULL
    WHEN regexp_matches(title, '[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]') THEN NULL
    WHEN regexp_matches(title, '[ăâêôơưđĂÂÊÔƠƯĐáàảãạấầẩẫậắằẳẵặéèẻẽẹếềểễệíìỉĩịóòỏõọốồổỗộớờởỡợúùủũụứừửữựýỳỷỹỵ]')
        THEN 'vi'
    WHEN NOT regexp_matches(title, '[^\p{Latin}\p{N}\p{P}\p{Z}\t-\r\x{85}]') THEN 'en'
END AS language
FROM visits
