WITH owned AS (
    SELECT billing_period, cost, usage_metadata.cluster_id, coalesce(owned_by, '(unknown)') AS owner
    FROM {{priced_records}} r
    LEFT JOIN clusters c
      ON c.workspace_id = r.workspace_id AND c.cluster_id = usage_metadata.cluster_id
     AND change_time < usage_end_time
    WHERE usage_metadata.cluster_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY change_time DESC, owned_by DESC NULLS LAST) = 1
)
SELECT billing_period, owner, count(*) AS records, count(DISTINCT cluster_id) AS cluster_count,
       sum(cost) AS cost
FROM owned
GROUP BY ALL
