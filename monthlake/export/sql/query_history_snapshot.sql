SELECT statement_id, workspace_id, compute.warehouse_id, execution_status, start_time, end_time,
       statement_text, error_message, total_duration_ms
FROM query_history
WHERE start_time >= TIMESTAMPTZ '2025-05-16 00:00:00+00'
