SELECT usage_date, workspace_id, sku_name, usage_unit, count(*) AS records,
       sum(if(record_type = 'ORIGINAL', usage_quantity, 0))::DECIMAL(28, 6) AS original_quantity,
       sum(if(record_type = 'ORIGINAL', 0, usage_quantity))::DECIMAL(28, 6) AS correction_quantity,
       sum(usage_quantity)::DECIMAL(28, 6) AS net_quantity
FROM {{usage_records}}
WHERE usage_date IS NOT NULL
GROUP BY ALL
