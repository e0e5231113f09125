SELECT path, state, doc ->> 'assemblyId' AS assembly_id, doc ->> 'billing_period' AS billing_period,
       doc ->> 'run_ts' AS run_ts, (doc ->> 'row_count')::BIGINT AS row_count,
       doc ->> '$.date_range.from' AS date_from, doc ->> '$.date_range.to' AS date_to,
       len(named_paths)::INT AS file_count
FROM {{listed_manifests}}
