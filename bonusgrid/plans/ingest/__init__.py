"""Ingest the portal's data deliveries into daily market snapshots."""
