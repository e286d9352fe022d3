SELECT 'unknown_instances' AS issue, project_id AS subject_id,
       list(instance_id ORDER BY instance_id) AS unknown_ids
FROM members ANTI JOIN instances USING (instance_id)
GROUP BY project_id
UNION ALL
SELECT 'unknown_parameters', instance_id, list(parameter_id ORDER BY parameter_id)
FROM declared ANTI JOIN metric_parameters USING (parameter_id)
GROUP BY instance_id
UNION ALL
SELECT 'empty_project', project_id, [] FROM projects ANTI JOIN members USING (project_id)
UNION ALL
SELECT 'empty_instance', instance_id, [] FROM instances ANTI JOIN declared USING (instance_id)
UNION ALL
SELECT 'unowned_instance', instance_id, [] FROM instances ANTI JOIN members USING (instance_id)
UNION ALL
SELECT 'unusable_bounds', parameter_id, []
FROM metric_parameters ANTI JOIN bounds USING (parameter_id)
