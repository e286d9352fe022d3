WITH below AS (
    SELECT project_id, instance_id, parameter_id, tag AS time_period,
           date_trunc(unit, c.time) AS time, count(*) AS cells, sum(sum_value) AS child_sum
    FROM aggregated_data c JOIN grains ON c.time_period = child_tag
    GROUP BY ALL
),
parents AS (
    SELECT *, true AS is_stored FROM aggregated_data WHERE time_period IN ('1d', '1w', '1M', '1Y')
)
SELECT project_id, instance_id, parameter_id, time_period, time,
       coalesce(cells, 0) AS child_count, child_sum, sum_value AS stored_sum,
       CASE
           WHEN is_stored IS NULL THEN 'missing'
           WHEN cells IS NULL THEN 'no_children'
           WHEN child_sum IS NOT DISTINCT FROM sum_value THEN 'equal'
           WHEN isfinite(child_sum) AND isfinite(sum_value)
               AND abs(child_sum - sum_value) <= 1e-6 * greatest(1, abs(child_sum), abs(sum_value))
               THEN 'equal'
           ELSE 'stale'
       END AS status
FROM below FULL JOIN parents USING (project_id, instance_id, parameter_id, time_period, time)
