SELECT request_id,
       (24 * (epoch_us(time) - epoch_us(from_time))
           // (epoch_us(to_time) - epoch_us(from_time)))::INTEGER AS slot,
       count(*) AS sample_count,
       arg_min(value, time) AS first_reading, arg_max(value, time) AS last_reading,
       min(value) AS min_value, max(value) AS max_value
FROM read_requests JOIN finite_samples USING (instance_id, parameter_id, time_period)
WHERE from_time <= time AND time < to_time
GROUP BY ALL
