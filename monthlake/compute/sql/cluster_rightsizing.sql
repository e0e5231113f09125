WITH peaks AS (
    SELECT workspace_id, cluster_id, count(*) AS samples,
           list_sort(list(cpu))[(count(*) * 95 + 99) // 100] AS p95_cpu,
           list_sort(list(mem))[(count(*) * 95 + 99) // 100] AS p95_mem
    FROM {{node_samples}}
    WHERE NOT driver AND cpu IS NOT NULL AND mem IS NOT NULL
    GROUP BY workspace_id, cluster_id
    HAVING samples >= 30
), configured AS (
    SELECT workspace_id, cluster_id, coalesce(worker_count, max_autoscale_workers) AS workers
    FROM clusters
    QUALIFY row_number() OVER (PARTITION BY workspace_id, cluster_id
                               ORDER BY change_time DESC, workers DESC NULLS LAST) = 1
)
SELECT *,
       CASE WHEN workers IS NOT NULL
            THEN greatest(1, ceil(round(workers * greatest(p95_cpu, p95_mem) / 80, 6)))::INT
       END AS suggested_workers,
       CASE sign(suggested_workers - workers)
            WHEN -1 THEN 'shrink' WHEN 0 THEN 'keep' WHEN 1 THEN 'grow' ELSE 'unknown' END AS advice
FROM peaks
LEFT JOIN configured USING (workspace_id, cluster_id)
