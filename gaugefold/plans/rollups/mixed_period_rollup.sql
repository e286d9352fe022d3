SELECT project_id, instance_id, parameter_id, time_period AS source_period,
       date_trunc('hour', time) AS time, count(*) AS sample_count,
       max(value) AS max_value, -max(-value) AS min_value,
       sum(value / CASE time_period WHEN '10s' THEN 360 WHEN '1m' THEN 60 WHEN '5m' THEN 12 END)
           AS avg_value,
       sum(value) AS sum_value
FROM raw_data JOIN owners USING (instance_id)
WHERE value IS NOT NULL
GROUP BY ALL
