WITH members AS (
    -- The terms that the plain SQL statements share. In all of them, -max(-x) is the minimum
    -- that gives NaN if any value is NaN.
    SELECT DISTINCT *
    FROM (SELECT project_id, unnest(p.instances) AS instance_id FROM projects p)
    WHERE instance_id IS NOT NULL
),
owners AS (
    SELECT instance_id, min(project_id) AS project_id FROM members GROUP BY instance_id
),
edits AS (
    SELECT DISTINCT * FROM project_changes WHERE change_type IN ('add', 'remove')
),
edited_members AS (
    SELECT project_id, instance_id FROM members ANTI JOIN edits USING (project_id, instance_id)
    UNION ALL
    SELECT project_id, instance_id
    FROM edits
    GROUP BY project_id, instance_id
    HAVING last(change_type ORDER BY changed_at, change_id) = 'add'
),
declared AS (
    SELECT DISTINCT *
    FROM (SELECT instance_id, unnest(parameters) AS parameter_id FROM instances)
    WHERE parameter_id IS NOT NULL
),
catalogued AS (
    SELECT project_id, instance_id, parameter_id
    FROM members JOIN declared USING (instance_id) JOIN metric_parameters USING (parameter_id)
),
bounds AS (
    SELECT parameter_id, min_value AS low, max_value AS high
    FROM metric_parameters
    WHERE isfinite(min_value) AND isfinite(max_value) AND min_value < max_value
),
grains(tag, unit, child_tag, children) AS (
    VALUES ('1h', 'hour', NULL, 60), ('1d', 'day', '1h', 24), ('1w', 'week', '1d', 7),
           ('1M', 'month', '1d', NULL), ('1Y', 'year', '1M', 12)
),
samples AS (
    SELECT *, date_trunc('hour', time) AS clock_hour, time::DATE AS day
    FROM raw_data
    WHERE time_period = '1m' AND value IS NOT NULL
),
finite_samples AS (
    SELECT * FROM samples WHERE isfinite(value)
),
sample_hours AS (
    SELECT instance_id, parameter_id, clock_hour AS time, '1h' AS time_period,
           max(value) AS max_value, -max(-value) AS min_value,
           sum(value) / 60 AS avg_value, sum(value) AS sum_value
    FROM samples
    GROUP BY ALL
),
owned_hours AS (
    SELECT project_id, h.* FROM sample_hours h JOIN owners USING (instance_id)
),
aligned_cells AS (
    SELECT c.* FROM aggregated_data c JOIN grains ON time_period = tag
    WHERE time = date_trunc(unit, time)
)
