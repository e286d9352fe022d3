WITH present AS (
    SELECT instance_id, parameter_id, clock_hour, count(DISTINCT minute(time)) AS filled
    FROM samples
    WHERE time >= '2024-12-19' AND time < '2025-01-02 10:00'
    GROUP BY ALL
),
active AS (
    SELECT instance_id,
           unnest(generate_series(min(p.clock_hour), max(p.clock_hour), INTERVAL 1 HOUR))
               AS clock_hour
    FROM present p
    GROUP BY instance_id
)
SELECT project_id, instance_id, parameter_id, clock_hour AS time,
       coalesce(filled, 0)::INTEGER AS present_minutes, coalesce(filled, 0) / 60 AS coverage
FROM catalogued
JOIN active USING (instance_id)
LEFT JOIN present USING (instance_id, parameter_id, clock_hour)
