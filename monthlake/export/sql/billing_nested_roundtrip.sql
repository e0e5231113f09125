SELECT record_id,
       CASE WHEN custom_tags IS NOT NULL THEN coalesce(array_to_string(
           [tag.key || '=' || coalesce(tag.value, '<null>')
            FOR tag IN list_sort(map_entries(custom_tags))], ';'), '') END AS tag_text,
       usage_metadata IS NOT NULL AS has_metadata,
       usage_metadata.cluster_id, usage_metadata.job_run_id,
       identity_metadata.run_as, product_features.is_serverless
FROM {{dated_usage}}
