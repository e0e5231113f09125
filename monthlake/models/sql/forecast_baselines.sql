-- The actual and baseline cost of each day that is forecast.
SELECT workspace_id, forecast_date,
       sum(if(usage_date = forecast_date, cost, 0)) AS actual_cost,
       sum(if(DATE '2025-06-01' - usage_date BETWEEN 1 AND 56, cost, 0))::DOUBLE / 56
           AS baseline_cost
FROM (SELECT *, DATE '2025-06-01' + unnest(range(14))::INT AS forecast_date
      FROM {{workspace_daily_cost}})
GROUP BY ALL
HAVING min(usage_date) < DATE '2025-06-01'
