SELECT cluster_id, workspace_id, instance_id, start_time, driver, node_type,
       cpu_user_percent, mem_used_percent, network_sent_bytes,
       disk_free_bytes_per_mount_point['/scratch'] AS scratch_free_bytes
FROM node_timeline
WHERE start_time >= TIMESTAMPTZ '2025-05-16 00:00:00+00'
