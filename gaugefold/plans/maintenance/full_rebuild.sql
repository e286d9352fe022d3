FROM {{plans/maintenance/rollup_cascade.sql}}
