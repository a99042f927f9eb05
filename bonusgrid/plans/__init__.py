"""Batch jobs for ingestion, calculation and export, and the daily pipeline that runs them."""
