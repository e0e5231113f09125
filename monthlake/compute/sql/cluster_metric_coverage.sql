WITH billed AS (
    SELECT workspace_id, usage_metadata.cluster_id,
           date_trunc('hour', usage_start_time AT TIME ZONE 'UTC') AS hour, sum(cost) AS hour_cost
    FROM {{priced_records}}
    WHERE usage_metadata.cluster_id IS NOT NULL AND usage_start_time >= '2025-05-16 00:00:00+00'
    GROUP BY ALL
), sampled AS (
    SELECT DISTINCT workspace_id, cluster_id, date_trunc('hour', utc_start) AS hour, true AS seen
    FROM {{node_samples}}
)
SELECT workspace_id, count(*) AS billed_hours, count(seen) AS measured_hours,
       sum(hour_cost) AS cost, coalesce(sum(hour_cost) FILTER (seen), 0) AS measured_cost
FROM billed
LEFT JOIN sampled USING (workspace_id, cluster_id, hour)
GROUP BY workspace_id
