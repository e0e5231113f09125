-- Each billing record once.
SELECT *, strftime(usage_date, '%Y-%m') AS billing_period,
       count(*) OVER (PARTITION BY record_id) AS copies
FROM billing_usage
QUALIFY row_number() OVER (PARTITION BY record_id) = 1
