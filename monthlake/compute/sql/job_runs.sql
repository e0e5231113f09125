-- One row per job run.
SELECT workspace_id, job_id, run_id,
       min(period_start_time) AS started, max(period_end_time) AS ended,
       first(result_state ORDER BY period_end_time DESC, result_state DESC)
           FILTER (result_state IS NOT NULL) AS result,
       result IN ('FAILED', 'TIMED_OUT') AS failed,
       count(DISTINCT period_end_time) FILTER (result_state IS NOT NULL) > 1 AS repaired
FROM job_run_timeline
GROUP BY workspace_id, job_id, run_id
