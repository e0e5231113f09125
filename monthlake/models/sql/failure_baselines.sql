-- The outcome and baseline risk of each run that is scored.
WITH runs AS (
    SELECT *, CASE WHEN started < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN failed::INT END AS known
    FROM {{job_runs}}
    WHERE result IS NOT NULL
)
SELECT workspace_id, job_id, run_id, failed,
       coalesce(avg(known) OVER (PARTITION BY workspace_id, job_id), avg(known) OVER (), 0)
           AS baseline_risk
FROM runs
QUALIFY known IS NULL
