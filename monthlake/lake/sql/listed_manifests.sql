-- The listed manifests; doc is null for those that cannot be read.
WITH parsed AS (
    SELECT path, CASE WHEN json_valid(content) THEN content::JSON END AS parsed
    FROM lake_listing
    WHERE ends_with(path, '/manifest.json')
), checked AS (
    SELECT path, CASE WHEN json_type(parsed, '$.assemblyId') = 'VARCHAR'
                       AND json_type(parsed, '$.row_count') IN ('BIGINT', 'UBIGINT')
                       AND json_type(parsed, '$.dataFiles') = 'ARRAY' THEN parsed END AS doc
    FROM parsed
)
SELECT path, doc, doc ->> '$.dataFiles[*].paths[*]' AS named_paths,
       CASE WHEN doc IS NULL THEN 'corrupt'
            WHEN json_array_length(doc, '$.dataFiles') = 0 THEN 'retracted'
            ELSE 'published' END AS state
FROM checked
