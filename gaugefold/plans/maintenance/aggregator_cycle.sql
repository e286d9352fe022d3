WITH hours AS (
    SELECT project_id, instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
           max(value) AS max_value, -max(-value) AS min_value,
           sum(value) / 60 AS avg_value, sum(value) AS sum_value
    FROM samples s JOIN owners USING (instance_id)
    WHERE s.time > '2025-01-02 09:00'
    GROUP BY ALL
),
with_hours AS (
    FROM hours
    UNION ALL
    FROM aggregated_data ANTI JOIN hours
        USING (project_id, instance_id, parameter_id, time_period, time)
),
days AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('day', c.time)::TIMESTAMP AS time, '1d' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 24 AS avg_value, sum(sum_value) AS sum_value
    FROM with_hours c
    WHERE c.time_period = '1h' AND c.time > '2025-01-01'
    GROUP BY ALL
),
with_days AS (
    FROM days
    UNION ALL
    FROM aggregated_data ANTI JOIN days
        USING (project_id, instance_id, parameter_id, time_period, time)
),
weeks AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('week', c.time)::TIMESTAMP AS time, '1w' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 7 AS avg_value, sum(sum_value) AS sum_value
    FROM with_days c
    WHERE c.time_period = '1d' AND c.time > '2024-12-30'
    GROUP BY ALL
),
months AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('month', c.time)::TIMESTAMP AS time, '1M' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / day(last_day(min(c.time))) AS avg_value, sum(sum_value) AS sum_value
    FROM with_days c
    WHERE c.time_period = '1d' AND c.time > '2024-12-01'
    GROUP BY ALL
),
with_months AS (
    FROM months
    UNION ALL
    FROM aggregated_data ANTI JOIN months
        USING (project_id, instance_id, parameter_id, time_period, time)
),
years AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc('year', c.time)::TIMESTAMP AS time, '1Y' AS time_period,
           max(max_value) AS max_value, -max(-min_value) AS min_value,
           sum(avg_value) / 12 AS avg_value, sum(sum_value) AS sum_value
    FROM with_months c
    WHERE c.time_period = '1M' AND c.time > '2024-01-01'
    GROUP BY ALL
),
written AS (
    FROM hours UNION ALL FROM days UNION ALL FROM weeks UNION ALL FROM months UNION ALL FROM years
)
FROM {{plans/maintenance/cells_after_upsert.sql}}
