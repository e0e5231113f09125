WITH active AS (
    SELECT workspace_id, job_id, run_id,
           sum(epoch_us(period_end_time) - epoch_us(period_start_time)) / 1e6 AS active_seconds
    FROM (SELECT DISTINCT workspace_id, job_id, run_id, period_start_time, period_end_time
          FROM job_run_timeline)
    GROUP BY ALL
), billed AS (
    SELECT workspace_id, usage_metadata.job_id, usage_metadata.job_run_id AS run_id,
           sum(cost) AS cost
    FROM {{priced_records}}
    GROUP BY ALL
)
SELECT workspace_id, job_id, run_id, started, ended, active_seconds, result, cost
FROM {{job_runs}}
JOIN active USING (workspace_id, job_id, run_id)
LEFT JOIN billed USING (workspace_id, job_id, run_id)
