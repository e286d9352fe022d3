WITH beats AS (
    SELECT instance_id, time,
           time > lag(time) OVER (PARTITION BY instance_id ORDER BY time) + INTERVAL 5 MINUTE
               AS after_pause
    FROM raw_data
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY instance_id ORDER BY time) AS run
    FROM beats
)
SELECT instance_id, min(time) AS first_time, max(time) AS last_time, count(*) AS row_count
FROM numbered
GROUP BY instance_id, run
