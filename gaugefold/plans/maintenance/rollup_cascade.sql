SELECT project_id, instance_id, parameter_id, date_trunc(unit, s.time) AS time, tag AS time_period,
       max(value) AS max_value, -max(-value) AS min_value,
       sum(value / CASE tag
           WHEN '1h' THEN 60
           WHEN '1d' THEN 1440
           WHEN '1w' THEN 10080
           WHEN '1M' THEN 1440 * day(last_day(s.time))
           ELSE 1440 * day(last_day(s.time)) * 12
       END) AS avg_value,
       sum(value) AS sum_value
FROM samples s JOIN owners USING (instance_id), grains
GROUP BY ALL
