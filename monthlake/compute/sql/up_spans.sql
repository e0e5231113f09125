-- The spans in which a warehouse was up, in microseconds since the epoch.
SELECT workspace_id, warehouse_id, epoch_us(event_time) AS up_from,
       lead(epoch_us(event_time)) OVER (PARTITION BY workspace_id, warehouse_id ORDER BY event_time)
           AS up_until,
       coalesce(max(cluster_count), 0) AS clusters
FROM warehouse_events
WHERE event_time IS NOT NULL
GROUP BY workspace_id, warehouse_id, event_time
QUALIFY up_until IS NOT NULL AND NOT bool_or(event_type = 'STOPPED')
