-- The billing rows that can be exported, repeats included.
SELECT *, strftime(usage_date, '%Y-%m') AS billing_period
FROM billing_usage
WHERE usage_date IS NOT NULL
