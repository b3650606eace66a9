WITH tracks AS (
    SELECT video_id, detail_id, recency, place, t.method, t.language,
        array_to_string([s.text FOR s IN t.segments IF s.text <> ''], ' ') AS spoken
    FROM visits, unnest(captions) WITH ORDINALITY AS entries(t, place)
)
SELECT video_id, detail_id, method, language, trimmed(spoken) AS transcript
FROM tracks WHERE method IN ('api', 'whisper') AND language IN ('vi', 'en') AND transcript <> ''
QUALIFY rank() OVER (PARTITION BY video_id ORDER BY recency, method, language DESC, place) = 1
