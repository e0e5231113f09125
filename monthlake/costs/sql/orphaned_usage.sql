WITH versions(resource_type, resource_id, workspace_id, change_time, delete_time) AS (
    SELECT 'job', job_id, workspace_id, change_time, delete_time FROM jobs
    UNION SELECT 'pipeline', pipeline_id, workspace_id, change_time, delete_time FROM pipelines
    UNION SELECT 'warehouse', warehouse_id, workspace_id, change_time, delete_time FROM warehouses
    UNION SELECT 'cluster', cluster_id, workspace_id, change_time, delete_time FROM clusters
), logged AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY workspace_id, resource_type, resource_id
                               ORDER BY change_time DESC, delete_time DESC NULLS LAST) = 1
)
SELECT workspace_id, resource_type, resource_id,
       if(change_time IS NULL, 'never_logged', 'after_deletion') AS finding, count(*) AS records,
       min(usage_date) AS first_date, max(usage_date) AS last_date, sum(cost) AS cost
FROM (SELECT DISTINCT * FROM {{billed_resources}})
JOIN (SELECT * EXCLUDE (workspace_id) FROM {{priced_records}}) USING (record_id)
LEFT JOIN logged USING (workspace_id, resource_type, resource_id)
WHERE change_time IS NULL OR usage_start_time >= delete_time
GROUP BY ALL
