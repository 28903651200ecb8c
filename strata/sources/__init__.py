"""Typed reading and writing: declared schemas, CSV dialects, JSON documents, partitioned
Parquet, format conversion and incremental upserts."""
