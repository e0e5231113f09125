WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY started, run_id) AS n,
           n - row_number() OVER (PARTITION BY workspace_id, job_id, failed
                                  ORDER BY started, run_id)
               AS island
    FROM {{job_runs}}
    WHERE result IS NOT NULL
), streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY workspace_id, job_id, island) AS streak
    FROM numbered
)
SELECT workspace_id, job_id, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (repaired) AS repaired_runs, failed_runs / runs AS failure_rate,
       max(streak) AS longest_failure_streak, arg_max(result, n) AS last_result
FROM streaks
GROUP BY workspace_id, job_id
