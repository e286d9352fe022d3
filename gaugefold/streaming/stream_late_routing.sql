WITH routed AS (
    SELECT *,
           if(time >= date_trunc('hour', written_at) - INTERVAL 1 HOUR, value, NULL) AS timely
    FROM samples
)
SELECT instance_id, parameter_id, clock_hour AS time,
       count(timely) AS timely_count, count(*) - count(timely) AS late_count,
       max(timely) AS max_value, -max(-timely) AS min_value,
       sum(timely) / 60 AS avg_value, sum(timely) AS sum_value
FROM routed
GROUP BY ALL
