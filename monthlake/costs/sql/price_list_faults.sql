WITH edges AS (
    SELECT sku_name, unnest([price_start_time, price_end_time]) AS edge FROM list_prices
), judged AS (
    SELECT sku_name, usage_quantity,
           (SELECT max(edge) FROM edges e
            WHERE e.sku_name = r.sku_name AND edge <= usage_start_time) AS fault_start,
           (SELECT min(edge) FROM edges e
            WHERE e.sku_name = r.sku_name AND edge > usage_start_time) AS fault_end,
           (SELECT count(*) FROM list_prices p
            WHERE p.sku_name = r.sku_name AND price_start_time <= usage_start_time
              AND coalesce(price_end_time, 'infinity') > usage_start_time) AS periods,
           unit_price
    FROM {{priced_records}} r
), faults AS (
    SELECT *, CASE WHEN fault_start IS NULL THEN 'not_listed' WHEN periods = 0 THEN 'gap'
                   WHEN unit_price IS NULL THEN 'no_amount' WHEN periods > 1 THEN 'overlap'
              END AS fault
    FROM judged
)
SELECT sku_name, fault, fault_start, fault_end, count(*) AS records,
       sum(usage_quantity)::DECIMAL(28, 6) AS net_quantity
FROM faults
WHERE fault IS NOT NULL
GROUP BY ALL
