SELECT instance_id, parameter_id, date_trunc('minute', w.time) AS time, time_period, value,
       written_at
FROM raw_writes w SEMI JOIN catalogued USING (instance_id, parameter_id)
WHERE time_period = '1m' AND w.time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY instance_id, parameter_id, date_trunc('minute', w.time)
    ORDER BY written_at DESC, write_id DESC
) = 1
