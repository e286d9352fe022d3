SELECT instance_id, parameter_id, time, time_period, value, received_at AS written_at
FROM {{plans/ingest/sample_lines_load.sql}} JOIN sample_lines USING (line_id)
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY instance_id, parameter_id, time_period, time
    ORDER BY received_at DESC, line_id DESC
) = 1
