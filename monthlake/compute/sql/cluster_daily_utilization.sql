SELECT workspace_id, cluster_id, utc_start::DATE AS metric_date, count(*) AS samples,
       count(DISTINCT instance_id) AS nodes, max(together) AS peak_nodes,
       avg(cpu) AS avg_cpu, max(cpu) AS max_cpu, avg(mem) AS avg_mem, max(mem) AS max_mem,
       sum(coalesce(network_sent_bytes, 0) + coalesce(network_received_bytes, 0))::BIGINT
           AS network_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY workspace_id, cluster_id, start_time) AS together
      FROM {{node_samples}})
GROUP BY ALL
