"""End-to-end jobs: the daily ingest, incremental loads and the warehouse build."""
