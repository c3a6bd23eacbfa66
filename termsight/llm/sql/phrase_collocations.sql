WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS n_words FROM pieces
), occurrences AS (
    SELECT lang, n_words, unnest(list_transform(
        range(1, len(words) - n_words + 2), lambda i: array_to_string(words[i:i + n_words - 1], ' ')
    )) AS phrase
    FROM worded
), counts AS MATERIALIZED (
    SELECT lang, n_words, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, n_words, string_split(phrase, ' ') AS words, unnest(range(1, n_words)) AS k
    FROM counts
    WHERE f >= 10
), parts AS MATERIALIZED (
    SELECT *, array_to_string(words[:k], ' ') AS first_part, array_to_string(words[k + 1:], ' ') AS rest FROM cuts
), scored AS (
    SELECT p.lang, p.phrase, a, x.f AS l, y.f AS r, (1000000 * a::hugeint * a // (x.f::hugeint * y.f))::bigint AS score
    FROM parts p
    JOIN counts x ON x.lang = p.lang AND x.phrase = first_part
    JOIN counts y ON y.lang = p.lang AND y.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([first_part, rest]) AS phrase, a AS longer FROM parts
), totals AS (
    SELECT lang, sum(f)::bigint AS n FROM counts WHERE n_words = 1 GROUP BY ALL
)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, s.phrase) AS rank,
       s.phrase, a, l, r, n, score
FROM scored s JOIN totals ON totals.lang = s.lang
WHERE NOT EXISTS (FROM inside i WHERE i.lang = s.lang AND i.phrase = s.phrase AND 100 * longer >= 50 * s.a)
QUALIFY rank <= 2000
