SELECT billing_period, workspace_id, coalesce(region, 'us-east-1') AS region,
       count(*) AS row_count, sum(usage_quantity)::DECIMAL(28, 6) AS net_quantity
FROM {{dated_usage}}
LEFT JOIN {{workspace_regions}} USING (workspace_id)
GROUP BY ALL
