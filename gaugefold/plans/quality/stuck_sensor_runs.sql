WITH marked AS (
    SELECT *,
           value <> lag(value) OVER series OR time > lag(time) OVER series + INTERVAL 5 MINUTE
               AS breaks
    FROM finite_samples
    WINDOW series AS (PARTITION BY instance_id, parameter_id ORDER BY time)
),
numbered AS (
    SELECT *,
           count(*) FILTER (breaks) OVER (PARTITION BY instance_id, parameter_id ORDER BY time)
               AS run
    FROM marked
)
SELECT instance_id, parameter_id, min(time) AS first_time, max(time) AS last_time,
       min(value) AS value, count(*) AS sample_count
FROM numbered
GROUP BY instance_id, parameter_id, run
HAVING count(*) >= 30
