-- The parents of the cells in `changed`, except those that have outlived some of their children:
-- they lack children, and hold more than the others account for before or after the change.
WITH versions AS (
    SELECT *, 'new' AS state FROM changed
    UNION ALL
    SELECT s.*, if(c.time IS NULL, 'kept', 'old')
    FROM stored s LEFT JOIN changed c USING (project_id, instance_id, parameter_id, time_period, time)
),
parents AS (
    SELECT project_id, instance_id, parameter_id,
           date_trunc(unit, c.time)::TIMESTAMP AS time, tag AS time_period,
           max(max_value) FILTER (state <> 'old') AS high,
           -max(-min_value) FILTER (state <> 'old') AS low,
           sum(avg_value) FILTER (state <> 'old') AS averages,
           sum(sum_value) FILTER (state <> 'old') AS total,
           max(max_value) FILTER (state <> 'new') AS old_high,
           -max(-min_value) FILTER (state <> 'new') AS old_low,
           sum(sum_value) FILTER (state <> 'new') AS old_total,
           count(*) FILTER (state <> 'old') AS present,
           min(coalesce(children, day(last_day(c.time)))) AS nominal
    FROM versions c JOIN grains ON c.time_period = child_tag
    GROUP BY ALL
    HAVING bool_or(state = 'new')
)
FROM {{plans/maintenance/cells_not_outlived.sql}}
