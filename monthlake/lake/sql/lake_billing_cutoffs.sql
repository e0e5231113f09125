SELECT root, watermark, least(watermark, DATE '2025-05-01') AS billing_cutoff,
       coalesce('watermark(' || watermark || ')', 'first-run(prev+current month)') AS cutoff_mode,
       (date_diff('month', billing_cutoff, DATE '2025-06-01') + 1)::INT AS window_months
FROM (SELECT root, max(month) AS watermark FROM {{rooted_entries}} GROUP BY root)
