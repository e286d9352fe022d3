SELECT project_id, instance_id, parameter_id, time,
       p.name AS project_name, i.name AS instance_name, m.name AS parameter_name, unit,
       c.max_value, c.min_value, avg_value, sum_value
FROM aggregated_data c
LEFT JOIN projects p USING (project_id)
LEFT JOIN instances i USING (instance_id)
LEFT JOIN metric_parameters m USING (parameter_id)
WHERE time_period = '1M'
