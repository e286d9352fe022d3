SELECT instance_id, parameter_id, time, value,
       lead(time) OVER newest AS previous_time, lead(value) OVER newest AS previous_value,
       (epoch_us(TIMESTAMP '2025-01-02 10:20:00') - epoch_us(time)) // 1000000 AS age_seconds
FROM samples
WHERE time <= '2025-01-02 10:20'
WINDOW newest AS (PARTITION BY instance_id, parameter_id ORDER BY time DESC)
QUALIFY row_number() OVER newest = 1
