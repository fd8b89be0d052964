"""Input tables and the adapters that ingest them into the Raw zone."""
