SELECT project_id, instance_id, parameter_id,
       date_trunc(unit, wall_time) - INTERVAL 3 HOUR AS time, tag AS time_period,
       max(value) AS max_value, -max(-value) AS min_value,
       sum(value / CASE tag
           WHEN '1d' THEN 1440
           WHEN '1w' THEN 10080
           WHEN '1M' THEN 1440 * dayofmonth(last_day(wall_time))
           ELSE 1440 * dayofmonth(last_day(wall_time)) * 12
       END) AS avg_value,
       sum(value) AS sum_value,
       date_trunc(unit, wall_time)::DATE AS local_date
FROM (SELECT *, time + INTERVAL 3 HOUR AS wall_time FROM samples)
JOIN owners USING (instance_id), grains
WHERE tag <> '1h'
GROUP BY ALL
