WITH idle AS (
    SELECT workspace_id, cluster_id, date_trunc('minute', utc_start) AS minute, count(*) AS samples
    FROM {{node_samples}}
    GROUP BY ALL
    HAVING max(cpu) < 5
), islands AS (
    SELECT *, minute - to_minutes(
        row_number() OVER (PARTITION BY workspace_id, cluster_id ORDER BY minute)) AS island
    FROM idle
)
SELECT workspace_id, cluster_id, min(minute) AT TIME ZONE 'UTC' AS idle_start,
       (max(minute) + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS idle_end,
       count(*) AS idle_minutes, sum(samples)::BIGINT AS node_minutes
FROM islands
GROUP BY workspace_id, cluster_id, island
HAVING idle_minutes >= 10
