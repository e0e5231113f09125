WITH endings AS (
    FROM job_run_timeline
    WHERE result_state IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, job_id, run_id
        ORDER BY period_end_time DESC, result_state DESC, termination_code DESC NULLS LAST) = 1
)
SELECT strftime(period_end_time AT TIME ZONE 'UTC', '%Y-%m') AS billing_period, workspace_id,
       coalesce(termination_code, 'UNKNOWN') AS termination_code, count(*) AS failed_runs,
       count(cost) AS billed_runs, coalesce(sum(cost), 0) AS cost
FROM endings
JOIN {{job_run_cost}} USING (workspace_id, job_id, run_id)
WHERE result_state IN ('FAILED', 'TIMED_OUT')
GROUP BY ALL
