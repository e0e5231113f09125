-- Each node sample once, with its total CPU use and its start on the UTC clock.
SELECT *, cpu_user_percent + cpu_system_percent AS cpu, mem_used_percent AS mem,
       start_time AT TIME ZONE 'UTC' AS utc_start
FROM node_timeline
QUALIFY row_number() OVER (PARTITION BY cluster_id, instance_id, start_time) = 1
