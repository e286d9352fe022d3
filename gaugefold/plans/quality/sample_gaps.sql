SELECT instance_id, parameter_id,
       lag(slot) OVER (PARTITION BY instance_id, parameter_id ORDER BY slot) + INTERVAL 1 MINUTE
           AS gap_start,
       slot AS gap_end,
       date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM (SELECT DISTINCT instance_id, parameter_id, date_trunc('minute', time) AS slot FROM samples)
QUALIFY gap_start < gap_end
