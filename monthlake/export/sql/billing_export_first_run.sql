SELECT *, 'us-east-1' AS region,
       strftime(usage_date, '%Y') AS year, strftime(usage_date, '%m') AS month
FROM {{late_corrections}}
