SELECT project_id, instance_id, parameter_id, p.name AS project_name, i.name AS instance_name,
       m.name AS parameter_name, unit, min_value, max_value
FROM catalogued
JOIN projects p USING (project_id)
JOIN instances i USING (instance_id)
JOIN metric_parameters m USING (parameter_id)
