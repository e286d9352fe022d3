WITH described AS (
    SELECT *, [max_value, min_value, avg_value, sum_value] AS measures,
           CASE time_period
               WHEN '1h' THEN 60
               WHEN '1d' THEN 1440
               WHEN '1w' THEN 10080
               WHEN '1M' THEN 1440 * day(last_day(time))
           END AS nominal
    FROM aggregated_data LEFT JOIN grains ON time_period = tag
),
checked AS (
    SELECT project_id, instance_id, parameter_id, time_period, time, unnest([
        if(tag IS NULL, 'unknown_period', NULL),
        if(time <> date_trunc(unit, time), 'off_boundary', NULL),
        if(list_count(measures) < 4, 'null_measure', NULL),
        if(list_contains([isfinite(m) FOR m IN measures], false), 'nonfinite_measure', NULL),
        if(isfinite(min_value) AND isfinite(max_value) AND min_value > max_value,
           'min_above_max', NULL),
        if(isfinite(avg_value) AND isfinite(sum_value)
               AND abs(avg_value * nominal - sum_value) > 1e-6 * greatest(1, abs(sum_value)),
           'average_not_nominal', NULL)
    ]) AS issue
    FROM described
)
FROM checked WHERE issue IS NOT NULL
