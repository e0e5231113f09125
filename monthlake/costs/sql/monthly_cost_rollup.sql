WITH located AS (
    SELECT r.*, CASE workspace_url WHEN 'https://ws-001.example.test' THEN 'us-west-2'
                                   WHEN 'https://ws-002.example.test' THEN 'eu-west-1'
                                   ELSE 'us-east-1' END AS region
    FROM {{priced_records}} r
    LEFT JOIN workspaces USING (workspace_id)
)
SELECT CASE grouping(billing_period, region, product)
            WHEN 0 THEN 'product' WHEN 1 THEN 'region' WHEN 3 THEN 'month'
            ELSE 'total' END AS grain,
       billing_period, region, product, count(*) AS records,
       count(*) - count(unit_price) AS unpriced_records, coalesce(sum(cost), 0) AS cost
FROM located
GROUP BY ROLLUP (billing_period, region, product)
