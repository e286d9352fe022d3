WITH levels AS (
    SELECT project_id, parameter_id, day, instance_id, date_trunc('minute', time) AS slot,
           max(value) AS reading
    FROM finite_samples JOIN owners USING (instance_id)
    GROUP BY ALL
),
totals AS (
    SELECT project_id, parameter_id, day, slot, sum(reading) AS total, count(*) AS reporting
    FROM levels
    GROUP BY ALL
),
peaks AS (
    SELECT project_id, parameter_id, day, instance_id, max(reading) AS peak FROM levels GROUP BY ALL
)
SELECT project_id, parameter_id, day, max(total) AS peak_total, sum(peak) AS sum_of_peaks,
       max(reporting) AS max_reporting, count(slot) AS minute_count
FROM (FROM totals UNION ALL BY NAME FROM peaks)
GROUP BY ALL
