"""DuckDB SQL reference implementations of the exact corpus queries, used to compute expected results in tests."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_TRANSLATE_ARGS = (
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
)

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

EXACT_DEDUP = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

URL_FILTER = f"""
WITH rules (verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_CASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM (SELECT doc_id, translate(text, {_LOWER_CASE_TRANSLATE_ARGS}) AS text FROM documents)),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
pairs AS (
    SELECT doc_id, if(n = 1, word, word || ' ' || lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM words),
shingles AS (SELECT DISTINCT doc_id, shingle FROM pairs WHERE shingle IS NOT NULL),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 80 * (x.n + y.n - common)),
reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(translate(text, {_LOWER_CASE_TRANSLATE_ARGS}), '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS words
    FROM documents),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS first FROM pieces),
counts AS (
    SELECT lang, words[first : first + size - 1] AS words, count(*) AS f
    FROM starts, range(1, 6) sizes (size) WHERE first + size - 1 <= len(starts.words) GROUP BY ALL HAVING f >= 100),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
candidates AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT cuts.lang, phrase, a, x.f AS l, y.f AS r, n, (1000::HUGEINT * a * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts x ON x.lang = cuts.lang AND x.words = cuts.words[1 : k]
    JOIN counts y ON y.lang = cuts.lang AND y.words = cuts.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000
"""
