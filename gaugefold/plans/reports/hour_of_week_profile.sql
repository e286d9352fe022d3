SELECT project_id, parameter_id,
       isodow(time)::INTEGER AS iso_weekday, hour(time)::INTEGER AS hour_of_day,
       count(*) AS cell_count, count(DISTINCT time::DATE) AS day_count,
       avg(avg_value) AS mean_avg, max(max_value) AS peak_value
FROM aligned_cells
WHERE time_period = '1h' AND isfinite(avg_value) AND isfinite(max_value)
GROUP BY ALL
