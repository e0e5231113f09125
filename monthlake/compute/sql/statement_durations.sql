-- The sorted durations whose percentiles are estimated.
SELECT workspace_id, compute.warehouse_id, coalesce(statement_type, 'UNKNOWN') AS statement_type,
       list_sort(list(total_duration_ms)) AS durations
FROM query_history
WHERE execution_status = 'FINISHED'
  AND compute.warehouse_id IS NOT NULL AND total_duration_ms IS NOT NULL
GROUP BY ALL
