SELECT time_period, instance_id, parameter_id, count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS nonfinite_count,
       min(time) AS first_time, max(time) AS last_time, max(written_at) AS last_written_at,
       sum(value) FILTER (isfinite(value)) AS finite_sum
FROM raw_data
GROUP BY ALL
