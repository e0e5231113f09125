WITH days AS (
    SELECT *, usage_date - lag(usage_date) OVER (PARTITION BY workspace_id ORDER BY usage_date)
                  AS step
    FROM (SELECT DISTINCT workspace_id, usage_date FROM billing_usage WHERE usage_date IS NOT NULL)
)
SELECT workspace_id, workspace_id IN (SELECT workspace_id FROM workspaces) AS listed,
       min(usage_date) AS first_date, max(usage_date) AS last_date,
       count(usage_date)::INT AS active_days,
       CASE WHEN active_days > 0 THEN coalesce(max(step) - 1, 0)::INT END AS longest_gap_days,
       (DATE '2025-06-15' - last_date)::INT AS days_behind
FROM (SELECT workspace_id FROM workspaces UNION SELECT workspace_id FROM billing_usage)
LEFT JOIN days USING (workspace_id)
WHERE workspace_id IS NOT NULL
GROUP BY workspace_id
