WITH days AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('day', c.time)::TIMESTAMP AS time, '1d' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 24 AS avg_value, sum(sum_value) AS sum_value
    FROM aggregated_data c
    WHERE c.time_period = '1h' AND c.time < '2024-12-12'
    GROUP BY ALL
)
FROM aggregated_data WHERE time_period <> '1h' OR time >= '2024-12-12'
UNION ALL
FROM days ANTI JOIN aggregated_data
    USING (project_id, instance_id, parameter_id, time_period, time)
