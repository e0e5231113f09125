WITH expected AS (
    SELECT root, unnest([
        'billing_usage', 'list_prices', 'clusters', 'warehouses', 'jobs', 'pipelines', 'workspaces',
        'node_timeline', 'warehouse_events', 'job_run_timeline', 'query_history'
    ]) AS table_name
    FROM {{lake_billing_cutoffs}}
), stored AS (
    SELECT root, table_name,
           table_name NOT IN ('pipelines', 'job_run_timeline', 'query_history') AS required,
           count(path) AS data_files, coalesce(sum(size_bytes), 0)::BIGINT AS data_bytes,
           max(modified_time) AS last_written
    FROM expected
    LEFT JOIN (FROM lake_listing WHERE ends_with(path, '.parquet'))
      ON root || 'table=' || table_name || '/'
       = regexp_extract(path, '^.*?/source=system_tables/[^/]*/')
    GROUP BY root, table_name
)
SELECT *, CASE WHEN data_files = 0 THEN 'missing'
               WHEN last_written < max(last_written) OVER (PARTITION BY root) - INTERVAL 24 HOUR
                   THEN 'behind'
               ELSE 'current' END AS state
FROM stored
