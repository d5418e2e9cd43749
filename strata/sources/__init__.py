"""Reading bronze deliveries, incremental CSV ingest, and catalog tables."""
