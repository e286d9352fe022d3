"""Jobs that ingest samples from typed writes and agents' JSON lines."""
