-- Each billing record once, with the price that was in force when its usage started.
SELECT u.*, p.pricing."default" AS unit_price, p.pricing.effective_list."default" AS effective_price
FROM {{usage_records}} u
LEFT JOIN list_prices p
  ON p.sku_name = u.sku_name
 AND p.price_start_time <= u.usage_start_time
 AND coalesce(p.price_end_time, 'infinity') > u.usage_start_time
QUALIFY row_number() OVER (PARTITION BY u.record_id ORDER BY p.price_start_time DESC) = 1
