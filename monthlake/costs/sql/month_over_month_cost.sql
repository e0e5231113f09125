WITH billed AS (
    SELECT workspace_id, sku_name, date_trunc('month', usage_date) AS month, sum(cost) AS cost
    FROM {{priced_records}}
    GROUP BY ALL
), calendar AS (
    SELECT workspace_id, sku_name,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month, 0 AS cost
    FROM billed
    GROUP BY workspace_id, sku_name
), months AS (
    SELECT workspace_id, sku_name, month, sum(cost) AS cost
    FROM (FROM billed UNION ALL FROM calendar)
    GROUP BY ALL
)
SELECT workspace_id, sku_name, strftime(month, '%Y-%m') AS billing_period, cost,
       lag(cost) OVER (PARTITION BY workspace_id, sku_name ORDER BY month) AS previous_cost,
       cost - previous_cost AS cost_change,
       cost_change::DOUBLE / nullif(previous_cost, 0) AS change_ratio,
       sum(cost) OVER (PARTITION BY workspace_id, sku_name, year(month) ORDER BY month)
           AS year_to_date
FROM months
