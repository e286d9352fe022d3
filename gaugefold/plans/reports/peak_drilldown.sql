SELECT project_id, parameter_id, day, instance_id, time AS peak_time, value AS peak_value,
       count(*) OVER (PARTITION BY project_id, parameter_id, day, value) AS tied_samples,
       sum(value) OVER (PARTITION BY instance_id, parameter_id, clock_hour) / 60 AS hour_avg_value
FROM finite_samples JOIN owners USING (instance_id)
QUALIFY row_number() OVER (
    PARTITION BY project_id, parameter_id, day ORDER BY value DESC, time, instance_id
) = 1
