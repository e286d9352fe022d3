SELECT coalesce(o.project_id, c.project_id) AS project_id, c.* EXCLUDE (project_id),
       c.project_id AS stored_project_id
FROM aggregated_data c LEFT JOIN owners o USING (instance_id)
QUALIFY o.project_id IS NULL OR row_number() OVER (
    PARTITION BY instance_id, parameter_id, time_period, time
    ORDER BY c.project_id = o.project_id DESC, c.project_id
) = 1
