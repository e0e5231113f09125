WITH manifests AS (FROM {{listed_manifests}} WHERE contains(path, '/table=billing_usage/')),
named AS (SELECT DISTINCT unnest(named_paths) AS path FROM manifests)
SELECT path, 'missing' AS finding, NULL::BIGINT AS size_bytes
FROM named ANTI JOIN lake_listing USING (path)
WHERE path IS NOT NULL
UNION ALL
SELECT f.path,
       CASE m.state WHEN 'corrupt' THEN 'corrupt_manifest' WHEN 'retracted' THEN 'retracted'
                    WHEN 'published' THEN 'unlisted' ELSE 'no_manifest' END,
       f.size_bytes
FROM (FROM lake_listing ANTI JOIN named USING (path)) f
LEFT JOIN manifests m ON m.path = regexp_replace(f.path, '[^/]*$', 'manifest.json')
WHERE contains(f.path, '/table=billing_usage/') AND ends_with(f.path, '.parquet')
