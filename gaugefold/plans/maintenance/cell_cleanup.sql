WITH placed AS (
    SELECT c.*, coalesce(date_trunc(unit, time), time) AS bucket_start,
           CASE time_period
               WHEN '1h' THEN 60
               WHEN '1d' THEN 1440
               WHEN '1w' THEN 10080
               WHEN '1M' THEN 1440 * day(last_day(time))
           END AS nominal
    FROM aggregated_data c LEFT JOIN grains ON time_period = tag
    QUALIFY row_number() OVER (
        PARTITION BY project_id, instance_id, parameter_id, time_period, bucket_start ORDER BY time
    ) = 1
)
SELECT project_id, instance_id, parameter_id, bucket_start AS time, time_period,
       max_value, min_value,
       if(isfinite(avg_value) AND isfinite(sum_value)
              AND abs(avg_value * nominal - sum_value) > 1e-6 * greatest(1, abs(sum_value)),
          sum_value / nominal, avg_value) AS avg_value,
       sum_value
FROM placed
