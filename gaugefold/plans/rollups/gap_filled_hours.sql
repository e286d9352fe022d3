WITH observed AS (
    SELECT instance_id, parameter_id, date_trunc('minute', time) AS slot,
           arg_max(value, time) AS value
    FROM finite_samples
    GROUP BY ALL
),
spaced AS (
    SELECT *, date_diff('minute', slot, lead(slot) OVER series) AS step
    FROM observed
    WINDOW series AS (PARTITION BY instance_id, parameter_id ORDER BY slot)
),
filled AS (
    SELECT *, unnest(range(if(step <= 11, step, 1))) AS later FROM spaced
)
SELECT instance_id, parameter_id, date_trunc('hour', slot + to_minutes(later)) AS time,
       (count(*) FILTER (later = 0))::INTEGER AS observed_minutes,
       (count(*) FILTER (later > 0))::INTEGER AS filled_minutes,
       sum(value) AS sum_value, sum(value) / 60 AS avg_value
FROM filled
GROUP BY ALL
