WITH records AS (
    SELECT *, record_type = 'RETRACTION' AS retracts,
           to_json(row(workspace_id, sku_name, epoch_us(usage_start_time), cluster_id, job_id,
                       job_run_id, warehouse_id, pipeline_id, node_type, endpoint_name,
                       if(retracts, -usage_quantity, usage_quantity)::VARCHAR)) AS charge
    FROM (SELECT *, usage_metadata.* FROM {{usage_records}})
), counted AS (
    SELECT *, count(*) FILTER (NOT retracts) OVER (PARTITION BY charge) AS counterparts,
           row_number() OVER (PARTITION BY charge, retracts
                              ORDER BY ingestion_date NULLS FIRST, record_id) AS turn
    FROM records
)
SELECT record_id, workspace_id, sku_name, usage_start_time, usage_quantity,
       if(counterparts = 0, 'no_original', 'already_retracted') AS reason
FROM counted
WHERE retracts AND turn > counterparts
