WITH kept AS (
    SELECT *, delete_time IS NOT NULL AS deleted
    FROM clusters
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, cluster_id, change_time
        ORDER BY deleted DESC, worker_count DESC NULLS LAST, worker_node_type DESC NULLS LAST,
                 owned_by DESC NULLS LAST) = 1
)
SELECT workspace_id, cluster_id, change_time AS valid_from, lead(change_time) OVER log AS valid_to,
       (row_number() OVER log)::INT AS version, owned_by, worker_node_type, worker_count, deleted
FROM kept
WINDOW log AS (PARTITION BY workspace_id, cluster_id ORDER BY change_time)
