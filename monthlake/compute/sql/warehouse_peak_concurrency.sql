WITH timed AS (
    SELECT statement_id, workspace_id, compute.warehouse_id, start_time, end_time,
           waiting_at_capacity_duration_ms > 0 AS queued
    FROM query_history
    WHERE end_time > start_time
), counted AS (
    SELECT a.*, count(*) AS concurrency
    FROM timed a
    JOIN timed b
      ON b.workspace_id = a.workspace_id AND b.warehouse_id = a.warehouse_id
     AND b.start_time <= a.start_time AND b.end_time > a.start_time
    GROUP BY ALL
)
SELECT workspace_id, warehouse_id, (start_time AT TIME ZONE 'UTC')::DATE AS query_date,
       count(*) AS statements, max(concurrency) AS peak_concurrency,
       first(start_time ORDER BY concurrency DESC, start_time) AS peak_time,
       count(*) FILTER (queued) AS queued_statements
FROM counted
GROUP BY ALL
