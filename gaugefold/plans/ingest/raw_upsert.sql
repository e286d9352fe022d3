SELECT instance_id, parameter_id, time, time_period, value, written_at
FROM (FROM raw_data UNION ALL BY NAME FROM raw_writes)
WHERE instance_id IS NOT NULL AND parameter_id IS NOT NULL
  AND time IS NOT NULL AND time_period IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY instance_id, parameter_id, time_period, time
    ORDER BY written_at DESC, write_id DESC NULLS LAST
) = 1
