WITH hours AS (FROM owned_hours),
written AS {{plans/maintenance/hours_with_parents.sql}}
FROM {{plans/maintenance/cells_after_upsert.sql}}
