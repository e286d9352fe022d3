WITH days AS (
    SELECT *, date_diff('day', TIMESTAMP '2025-01-02', time) AS x
    FROM aligned_cells
    WHERE time_period = '1d' AND time < '2025-01-02' AND isfinite(avg_value)
),
fitted AS (
    SELECT project_id, instance_id, parameter_id, count(*) AS day_count,
           if(min(avg_value) = max(avg_value), 0, regr_slope(avg_value, x)) AS slope_per_day,
           if(min(avg_value) = max(avg_value), min(avg_value), regr_intercept(avg_value, x))
               AS level_now
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 14
)
SELECT fitted.*, level_now + 90 * slope_per_day AS level_in_90_days,
       level_in_90_days > high AS at_risk
FROM fitted LEFT JOIN bounds USING (parameter_id)
