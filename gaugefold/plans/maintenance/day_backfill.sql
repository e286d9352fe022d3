SELECT project_id, instance_id, parameter_id,
       date_trunc('day', c.time)::TIMESTAMP AS time, '1d' AS time_period,
       max(max_value) AS max_value, -max(-min_value) AS min_value,
       sum(avg_value) / 24 AS avg_value, sum(sum_value) AS sum_value
FROM aggregated_data c
WHERE c.time_period = '1h'
GROUP BY ALL
