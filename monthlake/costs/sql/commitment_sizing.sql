-- Tries the spend of every hour, and none at all, as the commitment for the 720 hours.
WITH hourly AS (
    SELECT product, greatest(sum(cost), 0) AS spend
    FROM {{priced_records}}
    WHERE usage_start_time >= '2025-05-16 00:00:00+00'
      AND usage_start_time < '2025-06-15 00:00:00+00'
    GROUP BY product, epoch_us(usage_start_time) // 3600000000
), candidates AS (
    SELECT product, spend AS hourly_commitment FROM hourly UNION SELECT product, 0 FROM hourly
), tried AS (
    SELECT product, unnest([10, 20, 30]) AS discount_percent, sum(spend) AS list_cost,
           hourly_commitment, sum(least(spend, hourly_commitment)) AS covered
    FROM candidates JOIN hourly USING (product)
    GROUP BY product, hourly_commitment
), valued AS (
    SELECT *, 100 * covered - hourly_commitment * 720 * (100 - discount_percent) AS cents FROM tried
)
SELECT product, discount_percent, list_cost, hourly_commitment, covered::DOUBLE AS covered_cost,
       covered::DOUBLE / nullif(hourly_commitment * 720, 0) AS utilization,
       cents::DOUBLE / 100 AS saving
FROM valued
QUALIFY row_number() OVER (PARTITION BY product, discount_percent
                           ORDER BY cents DESC, hourly_commitment DESC) = 1
