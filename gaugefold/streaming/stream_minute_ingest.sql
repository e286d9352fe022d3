FROM {{plans/ingest/minute_ingest.sql}}
