WITH published AS (
    SELECT root, (billing_period || '-01')::DATE AS month
    FROM {{lake_month_inventory}}
    WHERE has_manifest
), steps AS (
    SELECT a.root, a.month, least(min(b.month), DATE '2025-07-01') AS next_month
    FROM published a JOIN published b ON b.root = a.root AND b.month > a.month
    GROUP BY ALL
)
SELECT root, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
       strftime(next_month - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
       date_diff('month', month, next_month)::INT - 1 AS missing_months,
       date_diff('month', month, DATE '2025-06-01')::INT AS backfill_months
FROM steps
WHERE missing_months > 0
