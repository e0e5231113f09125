WITH spans AS (
    SELECT workspace_id, warehouse_id, up_until,
           greatest(up_from, epoch_us(TIMESTAMP '2025-05-16')) AS counted_from
    FROM {{up_spans}}
    WHERE up_until > counted_from
), overlapping AS (
    SELECT s.workspace_id, s.warehouse_id,
           greatest(epoch_us(start_time), counted_from) AS busy_from,
           least(epoch_us(end_time), up_until) AS busy_until
    FROM spans s
    JOIN query_history q
      ON q.workspace_id = s.workspace_id AND q.compute.warehouse_id = s.warehouse_id
     AND epoch_us(start_time) < up_until AND epoch_us(end_time) > counted_from
    WHERE end_time > start_time
), uncovered AS (
    SELECT *, greatest(0, busy_until - greatest(busy_from, max(busy_until) OVER (
        PARTITION BY workspace_id, warehouse_id ORDER BY busy_from, busy_until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS added
    FROM overlapping
)
SELECT workspace_id, warehouse_id, up / 1e6 AS up_seconds, coalesce(busy, 0) / 1e6 AS busy_seconds,
       (up - coalesce(busy, 0)) / 1e6 AS idle_seconds
FROM (SELECT workspace_id, warehouse_id, sum(up_until - counted_from) AS up FROM spans GROUP BY ALL)
LEFT JOIN (SELECT workspace_id, warehouse_id, sum(added) AS busy FROM uncovered GROUP BY ALL)
  USING (workspace_id, warehouse_id)
