SELECT billing_period, product,
       sum(if(late, 0, cost)) AS cost_at_close,
       sum(if(late AND record_type = 'ORIGINAL', cost, 0)) AS late_cost,
       sum(if(late AND record_type <> 'ORIGINAL', cost, 0)) AS correction_cost,
       sum(cost) AS final_cost, max(ingestion_date) AS last_change
FROM (SELECT *, coalesce(ingestion_date > last_day(usage_date), false) AS late
      FROM {{priced_records}})
GROUP BY ALL
