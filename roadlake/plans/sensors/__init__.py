"""Ingestion and reporting plans for sensor readings."""
