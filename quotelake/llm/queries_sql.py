"""DuckDB reference SQL for the exact columns of :mod:`quotelake.llm.queries`. Learned scores have no SQL equivalent."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _build_ngram_sql(table: str, partition_key: str) -> str:
    """Build a subquery that explodes ``words`` into each ``start`` position and its n-gram (``ahead``) of up to ten words."""
    return f"""(
        SELECT *, list(word) OVER (PARTITION BY {partition_key} ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ahead
        FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS start FROM {table}))"""


CONTAMINATION_PER_DOCUMENT = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC}) AS words FROM documents),
items AS (SELECT row_number() OVER () AS item_row, item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC}) AS words,
                 least(len(words), 10) AS width
          FROM benchmark),
windows AS (SELECT item_id, width, ahead AS phrase FROM {_build_ngram_sql("items", "item_row")} WHERE len(ahead) = width),
places AS (SELECT doc_id, start, width, ahead[1:width] AS phrase
           FROM {_build_ngram_sql("docs", "doc_id")}, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM places JOIN windows USING (phrase, width))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# DuckDB has no CRC-32 function, so this query also requires a precomputed ``folds`` table (doc_id, held_out).
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_SPACE}), '')) AS token, held_out
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

ARCHIVED_PAYLOADS = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
