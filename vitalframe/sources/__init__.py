"""Readers and writers: declared-schema table scans, registry-resolved scans, Parquet/CSV sinks."""
