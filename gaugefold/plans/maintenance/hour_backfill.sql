WITH written AS (
    SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
           max(value) AS max_value, -max(-value) AS min_value,
           sum(value) / 60 AS avg_value, sum(value) AS sum_value
    FROM samples s JOIN owners USING (instance_id)
    WHERE s.time >= '2023-11-29 10:00' AND s.time < '2025-01-02 10:20'
    GROUP BY ALL
)
FROM {{plans/maintenance/cells_after_upsert.sql}}
