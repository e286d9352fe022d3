WITH touched AS (
    SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
           max(value) AS high, -max(-value) AS low, sum(value) AS averages, sum(value) AS total,
           count(value) AS present, 60 AS nominal
    FROM {{plans/maintenance/winning_samples.sql}} s JOIN owners USING (instance_id)
    WHERE writes > 0
    GROUP BY ALL
),
parents AS (
    SELECT t.*, max_value AS old_high, min_value AS old_low, sum_value AS old_total
    FROM touched t LEFT JOIN sample_hours USING (instance_id, parameter_id, time)
),
hours AS {{plans/maintenance/cells_not_outlived.sql}},
current_hours AS (FROM owned_hours),
written AS {{plans/maintenance/hours_with_history_kept.sql}}
FROM {{plans/maintenance/cells_after_upsert.sql}}
