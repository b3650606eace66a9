WITH signs AS (
    SELECT video_id, lower(split_part(snippet.defaultAudioLanguage, '-', 1)) AS audio,
        lower(split_part(snippet.defaultLanguage, '-', 1)) AS declared,
        lower(concat(snippet.title, chr(10), snippet.description)) AS wording,
        split('the be to of and a in that have i it for not on with he as you do at this but his by from', ' ')
            AS common
    FROM visits QUALIFY rank() OVER (PARTITION BY video_id ORDER BY recency DESC) = 1
), decided AS (
    SELECT video_id, CASE
        WHEN audio IN ('en', 'vi') THEN [audio, 'audio']
        WHEN declared IN ('en', 'vi') THEN [declared, 'declared']
        WHEN regexp_matches(wording, '[ăâêôơưđáàảãạấầẩẫậắằẳẵặéèẻẽẹếềểễệíìỉĩịóòỏõọốồổỗộớờởỡợúùủũụứừửữựýỳỷỹỵ]')
            THEN ['vi', 'letters']
        WHEN len([w FOR w IN regexp_extract_all(wording, '[a-z'']+') IF list_contains(common, w)]) >= 3
            THEN ['en', 'words']
        ELSE [NULL, 'none']
    END AS finding
    FROM signs
)
SELECT video_id, finding[1] AS language, finding[2] AS evidence FROM decided
