WITH written AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('year', c.time)::TIMESTAMP AS time, '1Y' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 12 AS avg_value, sum(sum_value) AS sum_value
    FROM aggregated_data c
    WHERE c.time_period = '1M' AND c.time > '2024-01-01'
    GROUP BY ALL
)
FROM {{plans/maintenance/cells_after_upsert.sql}}
