"""Readers and writers: Parquet tables, CSV lines and Avro backups."""
