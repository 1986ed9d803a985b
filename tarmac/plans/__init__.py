"""End-to-end plans: rankings, diagnostics, ingest, staged publishing, incremental loads."""
