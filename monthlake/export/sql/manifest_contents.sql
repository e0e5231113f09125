-- What the manifests of a whole export say, apart from their random ids and their file counts.
SELECT billing_period, 'billing_usage' AS table_name, '2025-06-15T18:00:00Z' AS run_ts,
       3 AS lookback_days, min(usage_date) AS date_from, max(usage_date) AS date_to,
       count(*) AS row_count, count(*) AS rows_in_files
FROM {{dated_usage}}
GROUP BY billing_period
