WITH RECURSIVE runs AS (
    SELECT workspace_id, run_id, min(parent_run_id) AS parent FROM job_run_timeline GROUP BY ALL
), chains AS (
    SELECT r.workspace_id, r.run_id AS root_run_id, r.run_id, 0 AS depth
    FROM runs r
    ANTI JOIN runs p ON p.workspace_id = r.workspace_id AND p.run_id = r.parent
    UNION ALL
    SELECT c.workspace_id, root_run_id, r.run_id, depth + 1
    FROM chains c
    JOIN runs r ON r.workspace_id = c.workspace_id AND r.parent = c.run_id
), billed AS (
    SELECT workspace_id, usage_metadata.job_run_id AS run_id, cost FROM {{priced_records}}
)
SELECT workspace_id, root_run_id, count(DISTINCT run_id) AS runs, max(depth) AS max_depth,
       coalesce(sum(cost) FILTER (depth = 0), 0) AS own_cost, coalesce(sum(cost), 0) AS chain_cost
FROM chains
LEFT JOIN billed USING (workspace_id, run_id)
GROUP BY ALL
