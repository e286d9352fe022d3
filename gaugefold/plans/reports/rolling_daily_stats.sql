SELECT project_id, instance_id, parameter_id, time,
       (count(*) OVER last_7)::INTEGER AS days_7d,
       sum(avg_value) FILTER (isfinite(avg_value)) OVER last_7 / 7 AS avg_7d,
       max(max_value) FILTER (isfinite(max_value)) OVER last_30 AS max_30d,
       sum(sum_value) FILTER (isfinite(sum_value)) OVER this_year AS sum_ytd
FROM aligned_cells
WHERE time_period = '1d'
WINDOW last_7 AS (
    PARTITION BY project_id, instance_id, parameter_id ORDER BY time RANGE INTERVAL 6 DAY PRECEDING
), last_30 AS (
    PARTITION BY project_id, instance_id, parameter_id ORDER BY time RANGE INTERVAL 29 DAY PRECEDING
), this_year AS (
    PARTITION BY project_id, instance_id, parameter_id, year(time) ORDER BY time
)
