-- The billing rows that a daily run on 2025-06-15 exports.
SELECT *
FROM {{dated_usage}}
QUALIFY billing_period >= '2025-05'
     OR max(ingestion_date) OVER (PARTITION BY billing_period) >= DATE '2025-06-08'
