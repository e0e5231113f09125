-- Each record's distinct tags, trimmed and lower-cased.
SELECT DISTINCT record_id, lower(trim(tag.key, ' ')) AS tag_key,
       lower(trim(coalesce(tag.value, ''), ' ')) AS tag_value
FROM (SELECT record_id, unnest(map_entries(custom_tags)) AS tag FROM billing_usage)
