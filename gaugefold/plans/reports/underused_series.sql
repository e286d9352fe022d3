SELECT project_id, instance_id, parameter_id, count(*) AS day_count, max(max_value) AS peak_value,
       (peak_value - low) / (high - low) AS peak_share
FROM aligned_cells JOIN bounds USING (parameter_id)
WHERE time_period = '1d' AND isfinite(max_value) AND time BETWEEN '2024-12-03' AND '2025-01-01'
GROUP BY project_id, instance_id, parameter_id, low, high
HAVING day_count >= 14 AND peak_share < 0.5
