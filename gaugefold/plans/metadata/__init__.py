"""Project, instance and parameter metadata: catalog, ownership, history and validation."""
