"""Readers, the ingest job, the JSON result sink and the shared folder for written tables."""
