SELECT project_id, parameter_id,
       time_bucket(INTERVAL 5 MINUTE, time) - to_minutes(back) AS span_start,
       count(*) AS sample_count, avg(value) AS mean_value, max(value) AS max_value
FROM finite_samples JOIN owners USING (instance_id), (VALUES (0), (5), (10)) AS slides(back)
GROUP BY ALL
