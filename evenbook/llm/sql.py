"""DuckDB reference queries for testing the parts of the corpus queries expressible in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

TEXT_MEASURES = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, eight) > 1
), covered AS (
    SELECT row_no, count(DISTINCT inside) AS n
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

WORD_FREQUENCY_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), '')) AS token
    FROM (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
"""
