WITH gone AS (
    (SELECT instance_id FROM members UNION SELECT instance_id FROM edits WHERE change_type = 'add')
    EXCEPT
    SELECT instance_id FROM edited_members
),
stored AS (
    SELECT *, instance_id IN (FROM gone) AS retired
    FROM (
        SELECT instance_id, true AS is_sample FROM raw_data
        UNION ALL
        SELECT instance_id, false FROM aggregated_data
    )
)
SELECT instance_id, retired,
       count(*) FILTER (is_sample AND NOT retired) AS kept_samples,
       count(*) FILTER (is_sample AND retired) AS archived_samples,
       count(*) FILTER (NOT is_sample AND NOT retired) AS kept_cells,
       count(*) FILTER (NOT is_sample AND retired) AS archived_cells
FROM stored
GROUP BY ALL
