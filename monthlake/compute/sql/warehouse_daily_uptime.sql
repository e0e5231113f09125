WITH days AS (
    SELECT *, unnest(range(up_from - up_from % 86400000000, up_until, 86400000000)) AS midnight
    FROM {{up_spans}}
), pieces AS (
    SELECT *, (least(up_until, midnight + 86400000000) - greatest(up_from, midnight)) / 1e6
                  AS length
    FROM days
)
SELECT workspace_id, warehouse_id, make_timestamp(midnight)::DATE AS up_date,
       sum(length) AS up_seconds, sum(length * clusters) AS cluster_seconds,
       max(clusters) AS peak_clusters
FROM pieces
GROUP BY ALL
