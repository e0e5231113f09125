-- Each dated billing record once, with its list cost, which is 0 without a price.
SELECT *, coalesce(billing_origin_product, 'UNKNOWN') AS product,
       coalesce(usage_quantity::DECIMAL(28, 6) * unit_price, 0)::DECIMAL(38, 10) AS cost
FROM {{records_with_prices}}
WHERE usage_date IS NOT NULL
