-- The cost of every day on which a workspace has records.
SELECT workspace_id, usage_date, sum(cost) AS cost
FROM {{priced_records}}
WHERE workspace_id IS NOT NULL
GROUP BY ALL
