WITH RECURSIVE reached(project_id, other_id) AS (
    SELECT project_id, project_id FROM projects
    UNION
    SELECT r.project_id, b.project_id
    FROM reached r JOIN members a ON a.project_id = r.other_id JOIN members b USING (instance_id)
)
SELECT r.project_id, min(other_id) AS group_id, count(DISTINCT other_id) AS project_count,
       count(DISTINCT instance_id) AS instance_count
FROM reached r LEFT JOIN members m ON m.project_id = r.other_id
GROUP BY r.project_id
