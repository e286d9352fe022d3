WITH added AS (
    SELECT instance_id, parameter_id, count(*) AS cells, sum(sum_value) AS added_sum
    FROM owned_hours ANTI JOIN aggregated_data
        USING (project_id, instance_id, parameter_id, time_period, time)
    WHERE time < '2024-12-26'
    GROUP BY ALL
),
counted AS (
    SELECT instance_id, parameter_id,
           count(*) FILTER (time < '2024-12-26') AS archived_rows,
           count(*) FILTER (time >= '2024-12-26') AS kept_rows
    FROM raw_data
    GROUP BY ALL
)
SELECT counted.*, coalesce(cells, 0) AS cells_added, added_sum
FROM counted LEFT JOIN added USING (instance_id, parameter_id)
