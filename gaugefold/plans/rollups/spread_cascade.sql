SELECT project_id, instance_id, parameter_id, tag AS time_period, date_trunc(unit, s.time) AS time,
       count(*) AS sample_count, avg(value) AS mean_value,
       CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 0 END AS stddev_value
FROM finite_samples s JOIN owners USING (instance_id), grains
GROUP BY ALL
