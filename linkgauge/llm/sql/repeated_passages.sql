WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_id, doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 49 <= n_words
              AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged
), left_over AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM covered WHERE NOT is_removed GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN left_over USING (row_id)
