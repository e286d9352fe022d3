SELECT project_id, parameter_id, time,
       (row_number() OVER ranking)::INTEGER AS place,
       instance_id, name AS instance_name, avg_value, max_value
FROM aligned_cells LEFT JOIN instances USING (instance_id)
WHERE time_period = '1d' AND isfinite(avg_value)
WINDOW ranking AS (PARTITION BY project_id, parameter_id, time ORDER BY avg_value DESC, instance_id)
QUALIFY place <= 3
