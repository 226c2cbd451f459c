"""Ingest, audit and aggregate telemetry from apps and back-end jobs."""
