WITH records AS (
    SELECT *, date_trunc('month', usage_date) AS month FROM {{priced_records}}
), calendar AS (
    SELECT sku_name,
           unnest(generate_series(min(month), (SELECT max(month) FROM records), INTERVAL 1 MONTH))
               AS month
    FROM records
    GROUP BY sku_name
), months AS (
    SELECT sku_name, month, coalesce(sum(usage_quantity), 0)::DECIMAL(28, 6) AS net_quantity,
           coalesce(sum(usage_quantity) FILTER (unit_price IS NULL), 0)::DECIMAL(28, 6)
               AS unpriced_quantity,
           coalesce(sum(records.cost), 0) AS cost,
           sum(records.cost)::DOUBLE / nullif(net_quantity - unpriced_quantity, 0)::DOUBLE AS price
    FROM calendar LEFT JOIN records USING (sku_name, month)
    GROUP BY sku_name, month
), valued AS (
    SELECT *, coalesce((SELECT arg_max(price, month) FROM months e
                        WHERE e.sku_name = m.sku_name AND e.month < m.month), price, 0) AS last_price
    FROM months m
)
SELECT strftime(m.month, '%Y-%m') AS billing_period, m.sku_name, m.net_quantity,
       m.unpriced_quantity, m.cost, m.cost - coalesce(e.cost, 0) AS cost_change,
       (m.net_quantity - coalesce(e.net_quantity, 0))::DOUBLE * last_price AS volume_effect,
       (coalesce(e.unpriced_quantity, 0) - m.unpriced_quantity)::DOUBLE * last_price
           AS unpriced_effect,
       cost_change::DOUBLE - volume_effect - unpriced_effect AS price_effect
FROM valued m
LEFT JOIN months e ON e.sku_name = m.sku_name AND e.month = m.month - INTERVAL 1 MONTH
