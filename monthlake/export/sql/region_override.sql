SELECT workspace_id, count(*) AS row_count, coalesce(region, 'us-east-1') AS region
FROM billing_usage
LEFT JOIN {{workspace_regions}} USING (workspace_id)
GROUP BY ALL
