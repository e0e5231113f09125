WITH RECURSIVE uses AS (
    SELECT DISTINCT workspace_id, job_id, unnest(compute_ids) AS cluster_id FROM job_run_timeline
), links AS (
    SELECT DISTINCT workspace_id, a.job_id AS member, b.job_id AS neighbour
    FROM uses a
    JOIN uses b USING (workspace_id, cluster_id)
), reached AS (
    SELECT workspace_id, job_id, job_id AS member FROM job_run_timeline
    UNION
    SELECT workspace_id, job_id, neighbour FROM reached JOIN links USING (workspace_id, member)
)
SELECT r.workspace_id, r.job_id, min(member) AS group_job_id, count(DISTINCT member) AS group_jobs,
       count(DISTINCT cluster_id) AS group_clusters
FROM reached r
LEFT JOIN uses u ON u.workspace_id = r.workspace_id AND u.job_id = member
GROUP BY ALL
