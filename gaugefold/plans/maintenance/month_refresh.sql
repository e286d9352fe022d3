WITH written AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('month', c.time)::TIMESTAMP AS time, '1M' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / day(last_day(min(c.time))) AS avg_value, sum(sum_value) AS sum_value
    FROM aggregated_data c
    WHERE c.time_period = '1d' AND c.time > '2024-12-01'
    GROUP BY ALL
)
FROM {{plans/maintenance/cells_after_upsert.sql}}
