-- The most specific resource of each billing row that names one, repeats included.
SELECT record_id, workspace_id,
       CASE WHEN job_id IS NOT NULL THEN 'job' WHEN pipeline_id IS NOT NULL THEN 'pipeline'
            WHEN warehouse_id IS NOT NULL THEN 'warehouse' ELSE 'cluster' END AS resource_type,
       coalesce(job_id, pipeline_id, warehouse_id, cluster_id) AS resource_id
FROM (SELECT record_id, workspace_id, usage_metadata.* FROM billing_usage)
WHERE resource_id IS NOT NULL
