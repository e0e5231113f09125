WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
), bytes AS (
    SELECT doc_id,
           unnest([{'place': i, 'onward': digits[2 * i + 1:2 * i + 200]}
                   FOR i IN range(strlen(digits) // 2)], recursive := true)
    FROM texts
), windows AS (
    SELECT doc_id, place, onward[:2] AS byte,
           strlen(onward) = 200 AND row_number() OVER (PARTITION BY onward ORDER BY doc_id, place) > 1
               AS repeats
    FROM bytes
), covered AS (
    SELECT doc_id, place, byte,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM windows
), edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN edged USING (doc_id)
GROUP BY doc_id
