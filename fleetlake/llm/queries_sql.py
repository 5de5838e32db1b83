"""DuckDB SQL equivalents of selected corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
           sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_EXPR} AS lowered FROM documents)
    WINDOW copies AS (PARTITION BY lowered)
"""

# Equivalent of the language_model_scores query, excluding the context-mixing model's columns.
WORD_COUNT_SCORES_SQL = rf"""
    WITH RECURSIVE checksums AS (
        SELECT doc_id, 0 AS step, 4294967295::BIGINT AS state FROM documents
        UNION ALL
        SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
        FROM (SELECT *, xor(state, IF(step % 8 = 0, ascii((doc_id::VARCHAR)[step // 8 + 1]), 0)) AS fed FROM checksums)
        WHERE step < 8 * length(doc_id::VARCHAR)
    ), folds AS (
        SELECT doc_id, xor(arg_max(state, step), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id
    ), tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+'), '')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
