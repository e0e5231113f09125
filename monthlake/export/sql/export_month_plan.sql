SELECT coalesce(strftime(usage_date, '%Y-%m'), 'none') AS billing_period,
       CASE WHEN min(usage_date) IS NULL THEN 'dropped'
            WHEN min(usage_date) >= DATE '2025-05-01' THEN 'window'
            WHEN max(ingestion_date) >= DATE '2025-06-08' THEN 'corrected'
            ELSE 'untouched' END AS action,
       count(*) AS row_count,
       count(*) FILTER (ingestion_date >= DATE '2025-06-08') AS recent_rows,
       min(usage_date) AS date_from, max(usage_date) AS date_to
FROM billing_usage
GROUP BY 1
