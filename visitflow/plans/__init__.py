"""Multi-step jobs: task runs, ingestion, incremental session maintenance."""
