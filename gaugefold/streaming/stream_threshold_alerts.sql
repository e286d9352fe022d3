WITH high_minutes AS (
    SELECT instance_id, parameter_id, date_trunc('minute', time) AS slot, max(value) AS peak
    FROM finite_samples JOIN bounds USING (parameter_id)
    WHERE (value - low) / (high - low) >= 0.9
    GROUP BY ALL
),
runs AS (
    SELECT *,
           epoch(slot) / 60
               - row_number() OVER (PARTITION BY instance_id, parameter_id ORDER BY slot) AS run
    FROM high_minutes
)
SELECT instance_id, parameter_id, min(slot) AS first_minute, max(slot) AS last_minute,
       count(*) AS minute_count, max(peak) AS peak_value
FROM runs
GROUP BY instance_id, parameter_id, run
HAVING count(*) >= 5
