WITH wrong AS (
    FROM {{plans/quality/hour_reconcile.sql}}
    WHERE status IN ('missing', 'stale') AND time BETWEEN '2024-12-26' AND '2025-01-02 09:00'
),
hours AS (FROM owned_hours SEMI JOIN wrong USING (project_id, instance_id, parameter_id, time)),
current_hours AS (FROM owned_hours)
FROM {{plans/maintenance/hours_with_history_kept.sql}}
