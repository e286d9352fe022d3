-- The new cells in `hours`, the expired hours of their days, and the cells above that may be renewed.
WITH bare_days AS (
    SELECT project_id, instance_id, parameter_id, time::DATE AS day FROM hours
    INTERSECT
    SELECT project_id, instance_id, parameter_id, time::DATE FROM aggregated_data WHERE time_period = '1d'
    EXCEPT
    SELECT project_id, instance_id, parameter_id, time::DATE FROM aggregated_data WHERE time_period = '1h'
),
restored AS (
    SELECT * EXCLUDE (day) FROM (SELECT *, time::DATE AS day FROM current_hours)
    SEMI JOIN bare_days USING (project_id, instance_id, parameter_id, day)
),
stored AS (FROM aggregated_data UNION ALL FROM restored),
days AS (WITH changed AS (FROM hours) FROM {{plans/maintenance/renewed_parents.sql}}),
weeks_and_months AS (WITH changed AS (FROM days) FROM {{plans/maintenance/renewed_parents.sql}}),
years AS (WITH changed AS (FROM weeks_and_months) FROM {{plans/maintenance/renewed_parents.sql}})
FROM restored ANTI JOIN hours USING (project_id, instance_id, parameter_id, time)
UNION ALL FROM hours UNION ALL FROM days UNION ALL FROM weeks_and_months UNION ALL FROM years
