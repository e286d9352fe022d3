WITH judged AS (
    SELECT *,
           CASE
               WHEN value IS NULL OR NOT isfinite(value) THEN 'unreadable'
               WHEN value < low THEN 'low'
               WHEN value > high THEN 'high'
           END AS reason,
           if(reason IS NULL, value, NULL) AS sound
    FROM raw_data LEFT JOIN bounds USING (parameter_id)
    WHERE time_period = '1m'
)
SELECT instance_id, parameter_id, date_trunc('hour', time) AS time,
       count(sound) AS sound_count,
       count(*) FILTER (reason = 'unreadable') AS unreadable_count,
       count(*) FILTER (reason = 'low') AS low_count,
       count(*) FILTER (reason = 'high') AS high_count,
       max(sound) AS max_value, min(sound) AS min_value,
       sum(sound) / 60 AS avg_value, sum(sound) AS sum_value
FROM judged
GROUP BY ALL
