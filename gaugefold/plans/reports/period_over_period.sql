WITH months AS (
    SELECT *, (project_id, instance_id, parameter_id) AS series
    FROM aligned_cells
    WHERE time_period = '1M' AND isfinite(avg_value)
)
SELECT m.project_id, m.instance_id, m.parameter_id, m.time, m.avg_value,
       p.avg_value AS previous_avg, y.avg_value AS year_ago_avg,
       (m.avg_value - p.avg_value) / nullif(abs(p.avg_value), 0) AS month_change,
       (m.avg_value - y.avg_value) / nullif(abs(y.avg_value), 0) AS year_change
FROM months m
LEFT JOIN months p ON p.series = m.series AND p.time = m.time - INTERVAL 1 MONTH
LEFT JOIN months y ON y.series = m.series AND y.time = m.time - INTERVAL 1 YEAR
