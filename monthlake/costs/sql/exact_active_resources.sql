-- The true numbers that the daily sketches estimate.
SELECT coalesce(billing_period, 'all') AS billing_period, count(*) AS row_count,
       count(DISTINCT usage_metadata.cluster_id) AS cluster_count,
       count(DISTINCT usage_metadata.job_run_id) AS run_count,
       count(DISTINCT identity_metadata.run_as) AS user_count
FROM {{dated_usage}}
GROUP BY ROLLUP (billing_period)
