WITH states AS (
    SELECT project_id, instance_id, '-infinity'::TIMESTAMP AS changed_at, 0 AS change_id,
           'add' AS change_type
    FROM members
    UNION ALL BY NAME
    FROM edits
),
belonging AS (
    SELECT instance_id, time, project_id
    FROM (SELECT DISTINCT instance_id, time FROM samples) JOIN states USING (instance_id)
    WHERE changed_at <= time
    GROUP BY ALL
    HAVING last(change_type ORDER BY changed_at, change_id) = 'add'
)
SELECT project_id, instance_id, parameter_id, clock_hour AS time, count(*) AS sample_count,
       max(value) AS max_value, -max(-value) AS min_value,
       sum(value) / 60 AS avg_value, sum(value) AS sum_value
FROM samples
JOIN (SELECT instance_id, time, min(project_id) AS project_id FROM belonging GROUP BY ALL)
    USING (instance_id, time)
GROUP BY ALL
