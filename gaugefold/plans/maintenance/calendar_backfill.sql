WITH weeks AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('week', c.time)::TIMESTAMP AS time, '1w' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 7 AS avg_value, sum(sum_value) AS sum_value
    FROM aggregated_data c
    WHERE c.time_period = '1d'
    GROUP BY ALL
),
months AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('month', c.time)::TIMESTAMP AS time, '1M' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / day(last_day(min(c.time))) AS avg_value, sum(sum_value) AS sum_value
    FROM aggregated_data c
    WHERE c.time_period = '1d'
    GROUP BY ALL
),
years AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('year', c.time)::TIMESTAMP AS time, '1Y' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 12 AS avg_value, sum(sum_value) AS sum_value
    FROM months c
    WHERE c.time_period = '1M'
    GROUP BY ALL
)
FROM weeks UNION ALL FROM months UNION ALL FROM years
