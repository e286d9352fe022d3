SELECT project_id, instance_id, parameter_id, tag AS time_period, bucket AS time,
       count(*) AS sample_count, avg(value) AS mean_value,
       count(*) / date_diff('minute', bucket, bucket + ('1 ' || unit)::INTERVAL) AS fill_ratio
FROM (
    SELECT *, date_trunc(unit, time) AS bucket
    FROM finite_samples JOIN owners USING (instance_id), grains
)
GROUP BY project_id, instance_id, parameter_id, tag, unit, bucket
