SELECT record_id, billing_period, coalesce(workspace_name, workspace_id::VARCHAR) AS workspace_name,
       sku_name, record_type <> 'ORIGINAL' AS is_correction, usage_quantity, unit_price,
       (usage_quantity::DECIMAL(28, 6) * unit_price)::DECIMAL(38, 10) AS list_cost,
       (usage_quantity::DECIMAL(28, 6) * effective_price)::DECIMAL(38, 10) AS effective_cost
FROM {{priced_records}}
LEFT JOIN workspaces USING (workspace_id)
