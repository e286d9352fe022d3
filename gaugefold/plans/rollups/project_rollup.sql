SELECT project_id, parameter_id, time_period, time, count(*) AS instance_count,
       max(max_value) AS max_value, -max(-min_value) AS min_value,
       avg(avg_value) AS avg_value, sum(sum_value) AS sum_value
FROM aligned_cells
GROUP BY ALL
