WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), worded AS (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS MATERIALIZED (
    SELECT lang, piece_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT lang, word, lead(word, 1) OVER next AS second, lead(word, 2) OVER next AS third, lead(word, 3) OVER next AS fourth
    FROM places
    WINDOW next AS (PARTITION BY piece_no ORDER BY place)
), occurrences AS (
    SELECT lang, unnest([1, 2, 3, 4]) AS size, unnest([
        word, word || ' ' || second, word || ' ' || second || ' ' || third,
        word || ' ' || second || ' ' || third || ' ' || fourth
    ]) AS phrase
    FROM runs
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences WHERE phrase IS NOT NULL GROUP BY ALL HAVING f >= 30
), totals AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), candidates AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1
), inner_parts AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, a
    FROM candidates, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= size AND j - i + 1 < size
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM candidates c, range(1, 4) AS places(k)
    WHERE k < size AND NOT EXISTS (
        SELECT 1 FROM inner_parts p WHERE p.lang = c.lang AND p.phrase = c.phrase AND 100 * p.a >= 80 * c.a
    )
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, (2000000::HUGEINT * a // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = c.head
    JOIN counts y ON y.lang = c.lang AND y.phrase = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
