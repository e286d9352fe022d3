SELECT project_id, instance_id, parameter_id, time,
       CASE
           WHEN s.time_period IS NULL THEN 'missing'
           WHEN c.time_period IS NULL THEN 'no_samples'
           WHEN list_bool_and([
               p[1] IS NOT DISTINCT FROM p[2] OR coalesce(
                   isfinite(p[1]) AND isfinite(p[2])
                       AND abs(p[1] - p[2]) <= 1e-6 * greatest(1, abs(p[1]), abs(p[2])),
                   false
               )
               FOR p IN [[s.max_value, c.max_value], [s.min_value, c.min_value],
                         [s.avg_value, c.avg_value], [s.sum_value, c.sum_value]]
           ]) THEN 'equal'
           ELSE 'stale'
       END AS status,
       s.sum_value AS stored_sum, c.sum_value AS computed_sum
FROM owned_hours c
FULL JOIN (FROM aggregated_data WHERE time_period = '1h') s
    USING (project_id, instance_id, parameter_id, time)
