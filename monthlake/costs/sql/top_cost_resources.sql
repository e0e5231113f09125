WITH resources AS (
    SELECT billing_period, resource_type, r.workspace_id, resource_id, sum(cost) AS cost
    FROM {{priced_records}} r
    JOIN (SELECT DISTINCT * FROM {{billed_resources}}) USING (record_id)
    GROUP BY ALL
)
SELECT billing_period, resource_type,
       row_number() OVER (PARTITION BY billing_period, resource_type
                          ORDER BY cost DESC, workspace_id NULLS LAST, resource_id)::INT
           AS cost_rank,
       workspace_id, resource_id, cost,
       sum(cost) OVER (PARTITION BY billing_period, resource_type) AS type_cost
FROM resources
QUALIFY cost_rank <= 10
