WITH hours AS (
    SELECT workspace_id, cluster_id, date_trunc('hour', utc_start) AS hour,
           count(*) FILTER (cpu < 5) / count(*) AS idle_share
    FROM {{node_samples}}
    WHERE cpu IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT workspace_id, usage_metadata.cluster_id, cost,
           date_trunc('hour', usage_start_time AT TIME ZONE 'UTC') AS hour
    FROM {{priced_records}}
)
SELECT workspace_id, cluster_id, count(DISTINCT hour) AS measured_hours,
       coalesce(sum(cost), 0) AS measured_cost, coalesce(sum(cost * idle_share), 0) AS idle_cost
FROM hours
LEFT JOIN billed USING (workspace_id, cluster_id, hour)
GROUP BY ALL
