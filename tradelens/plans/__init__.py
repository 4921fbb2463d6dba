"""Reports, line ingest, text export, batch jobs and the named query catalog."""
