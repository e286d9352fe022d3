SELECT instance_id, project_id,
       count(*) OVER (PARTITION BY instance_id) AS project_count,
       project_id = min(project_id) OVER (PARTITION BY instance_id) AS is_owner,
       (
           SELECT count(*) FROM aggregated_data c
           WHERE c.project_id = m.project_id AND c.instance_id = m.instance_id
       ) AS stored_cells
FROM members m
QUALIFY project_count > 1
