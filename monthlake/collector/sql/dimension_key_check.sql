WITH keys(table_name, workspace_id, entity_id) AS (
    SELECT 'workspaces', workspace_id, workspace_id::VARCHAR FROM workspaces
    UNION ALL SELECT 'clusters', workspace_id, cluster_id FROM clusters
    UNION ALL SELECT 'warehouses', workspace_id, warehouse_id FROM warehouses
    UNION ALL SELECT 'jobs', workspace_id, job_id FROM jobs
    UNION ALL SELECT 'pipelines', workspace_id, pipeline_id FROM pipelines
), uses(table_name, workspace_id, entity_id) AS (
    SELECT 'workspaces', workspace_id, workspace_id::VARCHAR FROM billing_usage
    UNION ALL SELECT 'clusters', workspace_id, usage_metadata.cluster_id FROM billing_usage
    UNION ALL SELECT 'warehouses', workspace_id, usage_metadata.warehouse_id FROM billing_usage
    UNION ALL SELECT 'jobs', workspace_id, usage_metadata.job_id FROM billing_usage
    UNION ALL SELECT 'pipelines', workspace_id, usage_metadata.pipeline_id FROM billing_usage
)
SELECT table_name, workspace_id, entity_id, key_rows, coalesce(used, 0) AS usage_rows,
       usage_rows * (key_rows - 1) AS extra_rows
FROM (SELECT *, count(*) AS key_rows FROM keys GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS used FROM uses GROUP BY ALL)
  USING (table_name, workspace_id, entity_id)
WHERE key_rows > 1
