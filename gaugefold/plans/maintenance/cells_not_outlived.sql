-- The recomputed cells in `parents` that may replace the stored ones without losing history.
SELECT project_id, instance_id, parameter_id, time, time_period,
       high AS max_value, low AS min_value, averages / nominal AS avg_value, total AS sum_value
FROM parents LEFT JOIN aggregated_data own
    USING (project_id, instance_id, parameter_id, time_period, time)
WHERE present >= nominal OR NOT list_contains([
    isfinite(x[1]) AND x[1] - coalesce(list_max([y FOR y IN x[2:] IF isfinite(y)]), '-inf'::DOUBLE)
        > 1e-6 * greatest(1, abs(x[1]))
    FOR x IN [
        [own.max_value, old_high, high],
        [-own.min_value, -old_low, -low],
        [abs(own.sum_value), abs(old_total), abs(total)]
    ]
], true)
