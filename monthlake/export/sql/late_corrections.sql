SELECT record_id, workspace_id, sku_name, usage_date, ingestion_date, record_type, usage_quantity
FROM {{due_usage}}
