-- The sorted readings whose weekly percentiles are estimated.
SELECT coalesce(node_type, 'unknown') AS node_type, driver,
       date_trunc('week', utc_start)::DATE AS week_start,
       list_sort(list(cpu)) AS cpu, list_sort(list(mem)) AS mem
FROM {{node_samples}} s
WHERE s.cpu IS NOT NULL AND s.mem IS NOT NULL
GROUP BY ALL
