WITH days AS (
    SELECT workspace_id, usage_metadata.warehouse_id, usage_date, sum(cost)::DOUBLE AS day_cost
    FROM {{priced_records}}
    WHERE workspace_id IS NOT NULL AND usage_metadata.warehouse_id IS NOT NULL
      AND usage_date >= DATE '2025-05-16'
    GROUP BY ALL
), statements AS (
    SELECT workspace_id, compute.warehouse_id, (start_time AT TIME ZONE 'UTC')::DATE AS usage_date,
           coalesce(executed_by, '(unknown)') AS who, total_task_duration_ms AS work
    FROM query_history
    WHERE work > 0
), users AS (
    SELECT workspace_id, warehouse_id, usage_date, day_cost, coalesce(who, '(idle)') AS executed_by,
           count(work) AS statements, coalesce(sum(work), 0)::BIGINT AS task_ms
    FROM days
    LEFT JOIN statements USING (workspace_id, warehouse_id, usage_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (day_cost),
       day_cost * if(statements = 0, 1, task_ms / sum(task_ms) OVER same_day) AS cost
FROM users
WINDOW same_day AS (PARTITION BY workspace_id, warehouse_id, usage_date)
