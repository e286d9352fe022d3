SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
       max(value) AS max_value, -max(-value) AS min_value,
       sum(value) / 60 AS avg_value, sum(value) AS sum_value
FROM samples s JOIN owners USING (instance_id)
WHERE s.time >= date_trunc('hour', written_at) - INTERVAL 1 HOUR
  AND s.time <= written_at + INTERVAL 5 MINUTE
GROUP BY ALL
