SELECT billing_period, tag_key, tag_value, count(*) AS records, sum(cost) AS cost
FROM {{priced_records}}
LEFT JOIN {{record_tags}} USING (record_id)
GROUP BY ALL
