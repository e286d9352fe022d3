WITH means AS (
    SELECT project_id, instance_id, parameter_id, time_bucket(INTERVAL 5 MINUTE, time) AS slot,
           avg(value) AS mean
    FROM finite_samples JOIN owners USING (instance_id)
    GROUP BY ALL
),
loads AS (
    SELECT project_id, parameter_id, slot, sum(mean) AS load FROM means GROUP BY ALL
)
SELECT project_id, parameter_id, date_trunc('month', slot)::DATE AS month, count(*) AS slot_count,
       list(load ORDER BY load)[(95 * count(*) + 99) // 100] AS sustained_load,
       max(load) AS peak_load
FROM loads
GROUP BY ALL
