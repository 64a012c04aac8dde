"""Incremental, restartable jobs that ingest source data into the raw zone and load it into Bronze."""
