WITH hours AS (
    FROM aligned_cells WHERE time_period = '1h' AND isfinite(avg_value)
),
baselines AS (
    SELECT project_id, instance_id, parameter_id, h.time, h.avg_value, count(*) AS baseline_count,
           avg(b.avg_value) AS baseline_mean, stddev_samp(b.avg_value) AS baseline_stddev
    FROM hours h JOIN hours b USING (project_id, instance_id, parameter_id)
    WHERE b.time BETWEEN h.time - INTERVAL 168 HOUR AND h.time - INTERVAL 1 HOUR
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(b.avg_value) < max(b.avg_value)
)
SELECT *, (avg_value - baseline_mean) / baseline_stddev AS score
FROM baselines
WHERE abs(score) > 3
