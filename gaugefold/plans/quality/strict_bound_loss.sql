WITH judged AS (
    SELECT *, CASE tag
        WHEN '1h' THEN time = clock_hour
        WHEN '1d' THEN hour(time) = 0
        WHEN '1w' THEN isodow(time) = 1
        WHEN '1M' THEN dayofmonth(time) = 1
        ELSE month(time) = 1
    END AS lost
    FROM finite_samples JOIN owners USING (instance_id), grains
)
SELECT project_id, parameter_id, tag AS time_period, date_trunc(unit, time) AS time,
       count(*) AS sample_count, sum(value) AS sum_value,
       count(*) FILTER (lost) AS lost_count, sum(if(lost, value, 0)) AS lost_sum
FROM judged
GROUP BY ALL
