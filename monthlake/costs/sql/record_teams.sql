-- The team of each record that is tagged with one.
SELECT record_id, min(tag_value) AS team
FROM {{record_tags}}
WHERE tag_key = 'team' AND tag_value <> ''
GROUP BY record_id
