"""Raw zone ingestion: catalogue responses, files, deliveries and snapshots."""
