-- The latest version of each minute sample, with the number of writes that touch its hour.
SELECT *, date_trunc('hour', time) AS clock_hour,
       count(write_id) OVER (PARTITION BY instance_id, parameter_id, clock_hour) AS writes
FROM (FROM raw_data UNION ALL BY NAME FROM raw_writes)
WHERE time_period = '1m' AND parameter_id IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY instance_id, parameter_id, time
    ORDER BY written_at DESC, write_id DESC NULLS LAST
) = 1
