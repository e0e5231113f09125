WITH entries AS {{rooted_entries}},
markers AS (
    SELECT root, try_strptime(content[:20], '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS last_run,
           CASE WHEN content[21] = chr(10) AND json_valid(content[22:])
                THEN content[22:]::JSON END AS doc
    FROM entries
    WHERE rest = '_SUCCESS'
), readable AS (
    FROM markers
    WHERE last_run IS NOT NULL
      AND json_type(doc, '$.exported') = 'ARRAY' AND json_type(doc, '$.skipped') = 'ARRAY'
)
SELECT root,
       CASE WHEN root NOT IN (SELECT root FROM markers) THEN 'never'
            WHEN last_run IS NULL THEN 'corrupt'
            WHEN last_run < TIMESTAMPTZ '2025-06-14 00:00:00+00' THEN 'stale'
            ELSE 'fresh' END AS state,
       last_run,
       json_array_length(doc, '$.exported')::INT AS exported_tables,
       json_array_length(doc, '$.skipped')::INT AS skipped_tables,
       CASE WHEN doc IS NOT NULL
            THEN coalesce(list_sum((doc ->> '$.exported[*].rows')::BIGINT[]), 0)::BIGINT
       END AS exported_rows
FROM (SELECT DISTINCT root FROM entries)
LEFT JOIN readable USING (root)
