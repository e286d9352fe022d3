WITH matches AS (
    SELECT r.*, time, value AS max_value, value AS min_value, value AS avg_value, value AS sum_value
    FROM read_requests r JOIN raw_data USING (instance_id, parameter_id, time_period)
    WHERE time_period = '1m'
    UNION ALL
    SELECT r.*, time, max_value, min_value, avg_value, sum_value
    FROM read_requests r
    JOIN aggregated_data USING (project_id, instance_id, parameter_id, time_period)
    WHERE time_period <> '1m'
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY time DESC))::INTEGER AS row_rank,
       time, max_value, min_value, avg_value, sum_value
FROM matches
WHERE coalesce(time >= from_time, true) AND coalesce(time < to_time, true)
QUALIFY coalesce(row_rank <= max_rows, true)
