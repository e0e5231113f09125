WITH versions(workspace_id, resource_type, resource_id, change_time, name) AS (
    SELECT workspace_id, 'job', job_id, change_time, name FROM jobs
    UNION ALL SELECT workspace_id, 'pipeline', pipeline_id, change_time, name FROM pipelines
    UNION ALL SELECT workspace_id, 'cluster', cluster_id, change_time, cluster_name FROM clusters
    UNION ALL SELECT workspace_id, 'warehouse', warehouse_id, change_time, warehouse_name
              FROM warehouses
), latest AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY workspace_id, resource_type, resource_id
                               ORDER BY change_time DESC, name DESC NULLS LAST) = 1
)
SELECT workspace_id, resource_type, resource_id,
       coalesce(nullif(name, ''), resource_id) AS resource_name,
       coalesce(name <> '', false) AS named, count(*) AS row_count
FROM {{billed_resources}}
LEFT JOIN latest USING (workspace_id, resource_type, resource_id)
GROUP BY ALL
