SELECT project_id, name,
       (
           SELECT coalesce(list(instance_id ORDER BY instance_id), [])
           FROM edited_members m
           WHERE m.project_id = ids.project_id
       ) AS instances,
       (
           SELECT count(*)
           FROM edited_members m
           JOIN declared USING (instance_id)
           JOIN metric_parameters USING (parameter_id)
           WHERE m.project_id = ids.project_id
       ) AS series_count
FROM (SELECT project_id FROM projects UNION SELECT project_id FROM edits) ids
LEFT JOIN projects USING (project_id)
