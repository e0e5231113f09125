WITH months AS (
    SELECT billing_period, record_type, count(*) AS records,
           list_sort(list((ingestion_date - usage_date)::INT)) AS lags,
           count(*) FILTER (date_diff('month', usage_date, ingestion_date) > 1) AS after_window
    FROM {{usage_records}}
    WHERE usage_date IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
)
SELECT billing_period, record_type, records,
       lags[(records * 50 + 99) // 100] AS p50_days, lags[(records * 95 + 99) // 100] AS p95_days,
       lags[(records * 99 + 99) // 100] AS p99_days, lags[records] AS max_days, after_window
FROM months
