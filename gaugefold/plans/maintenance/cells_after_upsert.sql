-- All stored cells, once those in `written` have replaced or joined them.
FROM written
UNION ALL
FROM aggregated_data ANTI JOIN written
    USING (project_id, instance_id, parameter_id, time_period, time)
