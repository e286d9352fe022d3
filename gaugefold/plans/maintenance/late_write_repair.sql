WITH winners AS {{plans/maintenance/winning_samples.sql}},
hours AS (
    SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
           max(value) AS max_value, -max(-value) AS min_value,
           sum(value) / 60 AS avg_value, sum(value) AS sum_value
    FROM winners s JOIN owners USING (instance_id)
    WHERE writes > 0
    GROUP BY ALL
)
FROM {{plans/maintenance/hours_with_parents.sql}}
