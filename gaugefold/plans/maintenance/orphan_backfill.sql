WITH new_owners AS (
    SELECT instance_id, min(project_id) AS project_id
    FROM edited_members ANTI JOIN members USING (instance_id)
    GROUP BY instance_id
),
hours AS (SELECT project_id, h.* FROM sample_hours h JOIN new_owners USING (instance_id)),
current_hours AS (FROM hours)
FROM {{plans/maintenance/hours_with_history_kept.sql}}
