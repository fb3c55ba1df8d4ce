"""DuckDB SQL that states by brute force what some of the corpus queries return. The tests compare the two."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_VERDICTS = rf"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
triples AS (
    SELECT *, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS repeats FROM triples),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS inside FROM counted
),
by_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (inside) AS n_repeat_words,
        count(*) FILTER (NOT regexp_matches(word, '\pL')) AS letterless,
        count(*) FILTER (length(word) > 1 AND regexp_full_match(word, '\P{{Ll}}*\p{{Lu}}\P{{Ll}}*')) AS capitals,
        coalesce(sum(len(regexp_extract_all(word, '[\x00-\x1f\x7f-\x9f\x{{fffd}}]'))), 0) AS broken
    FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
),
distinct_lines AS (
    SELECT doc_id, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed, count(*) AS times
    FROM (SELECT doc_id, unnest(lines) AS line FROM split) GROUP BY doc_id, line
),
by_lines AS (
    SELECT doc_id, sum(if(trimmed = '', 0, times)) AS n_lines,
        sum(if(trimmed = '', 0, times - 1))::BIGINT AS n_dup_lines,
        sum(length(trimmed) * (times - 1)) AS dup_chars,
        sum(if(regexp_matches(trimmed, '^[-*•‣◦] '), times, 0)) AS bullets,
        sum(if(regexp_matches(trimmed, '(\.\.\.|…)$'), times, 0)) AS ellipses
    FROM distinct_lines GROUP BY doc_id
),
judged AS (
    SELECT *, (if(n_words < 50, 1, 0) + if(2 * n_repeat_words > n_words, 2, 0) + if(4 * n_symbols > n_words, 4, 0)
        + if(10 * letterless > 3 * n_words, 8, 0) + if(2 * capitals > n_words, 16, 0)
        + if(word_chars BETWEEN 2 * n_words AND 15 * n_words, 0, 32) + if(5 * dup_chars > 2 * word_chars, 64, 0)
        + if(10 * bullets > 9 * n_lines, 128, 0) + if(ellipses > 2 AND 10 * ellipses > 3 * n_lines, 256, 0)
        + if(100 * broken > word_chars, 512, 0))::BIGINT AS failed_rules
    FROM by_words JOIN by_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules % 4 > 0 AS base_failed, failed_rules = 0 AS kept, failed_rules
FROM judged
"""

REPEATED_PASSAGES = rf"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
),
marked AS (SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 1 OR place + 2 <= size
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS peer, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.doc_id, peer FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = peer
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
),
reach AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION SELECT peer, origin FROM reach JOIN links USING (doc_id) WHERE origin < peer
)
SELECT doc_id, n_shingles, (SELECT min(origin) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
