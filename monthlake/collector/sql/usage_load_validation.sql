SELECT record_id,
       concat_ws(',', CASE WHEN usage_date IS NULL THEN 'no_date' END,
                      CASE WHEN r.workspace_id IS NOT NULL AND w.workspace_id IS NULL
                           THEN 'unknown_workspace' END,
                      CASE WHEN unit_price IS NULL THEN 'no_price' END) AS reasons,
       copies, sku_name, usage_quantity
FROM {{records_with_prices}} r
LEFT JOIN workspaces w ON w.workspace_id = r.workspace_id
WHERE reasons <> ''
