SELECT instance_id, parameter_id, count(*) AS row_count,
       count(DISTINCT date_trunc('hour', time)) AS hour_count,
       min(time) AS first_time, max(time) AS last_time,
       instance_id IN (SELECT instance_id FROM instances) AS registered
FROM raw_data ANTI JOIN members USING (instance_id)
GROUP BY instance_id, parameter_id
