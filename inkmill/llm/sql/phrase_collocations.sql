WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, phrase, count(*) AS a FROM (
        SELECT lang,
            unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY ALL HAVING count(*) >= 30
),
surrounded AS (
    SELECT lang, a, unnest([phrase[1:2], phrase[2:3], phrase[-2:], phrase[2:], phrase[:-2]]) AS part
    FROM counts WHERE len(phrase) > 2
),
cuts AS (
    SELECT *, unnest(range(1, len(phrase))) AS k FROM counts c
    WHERE NOT EXISTS (FROM surrounded s WHERE s.lang = c.lang AND s.part = c.phrase AND 100 * s.a >= 80 * c.a)
),
scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS words, c.a, head.a AS l, tail.a AS r,
        (2000000::HUGEINT * c.a // (head.a + tail.a))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, words) AS rank, words AS phrase,
    a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
