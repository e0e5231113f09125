WITH shaped AS (
    SELECT *, statement_text
        .regexp_replace('''[^'']*''', '?', 'g')
        .regexp_replace('[0-9]+', '?', 'g')
        .regexp_replace('[ \t\r\n]+', ' ', 'g')
        .trim(' ')
        .lower()
        .regexp_replace('\?( *, *\?)+', '?', 'g') AS shape
    FROM query_history
)
SELECT workspace_id, shape, count(*) AS statements, count(DISTINCT executed_by) AS user_count,
       coalesce(sum(total_task_duration_ms), 0)::BIGINT AS task_ms,
       coalesce(sum(read_bytes), 0)::BIGINT AS read_bytes
FROM shaped
WHERE shape <> ''
GROUP BY ALL
HAVING statements >= 2
