WITH recent AS (SELECT TIMESTAMPTZ '2025-05-16 00:00:00+00'),
counts(table_name, row_count) AS (
    SELECT 'billing_usage', count(*) FROM {{due_usage}}
    UNION ALL SELECT 'list_prices', count(*) FROM list_prices
    UNION ALL SELECT 'clusters', count(*) FROM clusters
    UNION ALL SELECT 'warehouses', count(*) FROM warehouses
    UNION ALL SELECT 'jobs', count(*) FROM jobs
    UNION ALL SELECT 'pipelines', count(*) FROM pipelines
    UNION ALL SELECT 'workspaces', count(*) FROM workspaces
    UNION ALL SELECT 'node_timeline', count(*) FROM node_timeline
              WHERE start_time >= (FROM recent)
    UNION ALL SELECT 'warehouse_events', count(*) FROM warehouse_events
              WHERE event_time >= (FROM recent)
    UNION ALL SELECT 'job_run_timeline', count(*) FROM job_run_timeline
              WHERE period_start_time >= (FROM recent)
    UNION ALL SELECT 'query_history', count(*) FROM query_history
              WHERE start_time >= (FROM recent)
)
SELECT table_name, table_name NOT IN ('pipelines', 'job_run_timeline', 'query_history') AS required,
       'ok' AS status, row_count
FROM counts
