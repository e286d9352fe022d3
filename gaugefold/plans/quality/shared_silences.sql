WITH heard AS (
    SELECT DISTINCT project_id, instance_id, time_bucket(INTERVAL 5 MINUTE, time) AS slot
    FROM raw_data JOIN owners USING (instance_id)
)
SELECT earlier.project_id, earlier.slot + INTERVAL 5 MINUTE AS slot_start,
       count(*) AS reporting_before, count(*) - count(later.slot) AS fell_silent
FROM heard earlier
LEFT JOIN heard later
    ON later.instance_id = earlier.instance_id AND later.slot = earlier.slot + INTERVAL 5 MINUTE
WHERE earlier.slot <= '2025-01-02 10:10'
GROUP BY ALL
HAVING fell_silent >= 2 AND reporting_before > 2 AND 2 * fell_silent > reporting_before
