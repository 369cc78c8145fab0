"""DuckDB SQL reference queries for the corpus jobs that have exact results."""

_WORDS = r"SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n : n + 4], ' ')
                                    FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM ({_WORDS.format(text=_LOWERED)}) WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shares AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shares JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, sizes.n_shingles"""

REPEATED_PASSAGES = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ({_WORDS.format(text="text")})
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS starting_here FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (SELECT doc_id, place, word, count(starting_here) OVER (PARTITION BY starting_here) AS times FROM windows
), judged AS (SELECT *, max(times) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS gone FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), phrases AS (
    SELECT lang, size, unnest([array_to_string(words[n : n + size - 1], ' ')
                               FOR n IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
), counts AS (SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS f FROM phrases GROUP BY ALL
), totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[: k], ' ') AS head, array_to_string(words[k + 1 :], ' ') AS tail
    FROM (SELECT *, unnest(range(1, size)) AS k FROM counts WHERE f >= 10)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, x.f AS l, y.f AS r,
           (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts JOIN counts x ON x.lang = cuts.lang AND x.phrase = head
              JOIN counts y ON y.lang = cuts.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), parts AS (SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts
), kept AS (
    SELECT * FROM scored
    ANTI JOIN parts ON parts.lang = scored.lang AND parts.phrase = scored.phrase AND 100 * longer >= 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000"""
