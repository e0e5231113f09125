WITH days AS {{workspace_daily_cost}},
reported AS (FROM days QUALIFY usage_date - min(usage_date) OVER (PARTITION BY workspace_id) >= 28),
baselines AS (
    SELECT d.workspace_id, d.usage_date, d.cost, coalesce(b.cost, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM reported) d
    LEFT JOIN days b ON b.workspace_id = d.workspace_id AND b.usage_date = d.usage_date - back
)
SELECT workspace_id, usage_date, cost,
       avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev,
       min(earlier) < max(earlier) AND cost > baseline_mean + 3 * baseline_stddev AS is_anomaly
FROM baselines
GROUP BY workspace_id, usage_date, cost
