SELECT tag_key, tag_value, count(*) AS records,
       (SELECT count(DISTINCT record_id) FROM billing_usage) AS total_records
FROM {{record_tags}}
GROUP BY tag_key, tag_value
HAVING records * 100 >= total_records
