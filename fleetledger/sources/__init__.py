"""Reading and writing tables: declared-schema scans, file ingest, staging, snapshots."""
