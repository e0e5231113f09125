SELECT root, strftime(month, '%Y-%m') AS billing_period,
       count(*) FILTER (is_data) AS data_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       bool_or(name = 'manifest.json') AS has_manifest,
       max(modified_time) AS last_modified
FROM (SELECT *, regexp_full_match(name, '[^/]*\.parquet') AS is_data FROM {{rooted_entries}})
WHERE month IS NOT NULL
GROUP BY ALL
