SELECT project_id, parameter_id, year(time)::INTEGER AS calendar_year,
       sum(sum_value) FILTER (month(time) = 1) AS m01,
       sum(sum_value) FILTER (month(time) = 2) AS m02,
       sum(sum_value) FILTER (month(time) = 3) AS m03,
       sum(sum_value) FILTER (month(time) = 4) AS m04,
       sum(sum_value) FILTER (month(time) = 5) AS m05,
       sum(sum_value) FILTER (month(time) = 6) AS m06,
       sum(sum_value) FILTER (month(time) = 7) AS m07,
       sum(sum_value) FILTER (month(time) = 8) AS m08,
       sum(sum_value) FILTER (month(time) = 9) AS m09,
       sum(sum_value) FILTER (month(time) = 10) AS m10,
       sum(sum_value) FILTER (month(time) = 11) AS m11,
       sum(sum_value) FILTER (month(time) = 12) AS m12,
       sum(sum_value) AS year_total, count(DISTINCT time)::INTEGER AS month_count
FROM aligned_cells
WHERE time_period = '1M' AND isfinite(sum_value)
GROUP BY ALL
