"""Batch jobs for raw ingestion, staging, attribution, the star schema and the daily pipeline."""
