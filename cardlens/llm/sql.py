"""DuckDB reference SQL for the corpus queries that have an exact result. Not optimised for scale."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_ALNUM_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_with_positions(table: str, id_column: str, token_pattern: str) -> str:
    return f"""
        SELECT {id_column}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM (SELECT {id_column}, regexp_extract_all({_LOWERCASE_TEXT}, '{token_pattern}') AS words FROM {table})"""


EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256({_LOWERCASE_TEXT}) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT})"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (text ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM ({_words_with_positions("documents", "doc_id", _WHITESPACE_TOKEN_PATTERN)})
    WINDOW text AS (PARTITION BY doc_id ORDER BY start) QUALIFY start <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_CONTAMINATION = f"""
WITH windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item, least(n_words, 13) AS width, string_agg(word, ' ') OVER run AS phrase
    FROM ({_words_with_positions("benchmark", "item_id", _ALNUM_TOKEN_PATTERN)})
    WINDOW run AS (PARTITION BY item_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY start <= n_words - width + 1
), places AS (
    SELECT doc_id, width, start, string_agg(word, ' ') OVER run AS phrase
    FROM ({_words_with_positions("documents", "doc_id", _ALNUM_TOKEN_PATTERN)}), (SELECT DISTINCT width FROM windows)
    WINDOW run AS (PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM places JOIN windows USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT}, '{_ALNUM_TOKEN_PATTERN}')) AS n_words FROM documents)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
