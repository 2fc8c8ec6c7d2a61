"""Declared source schemas, readers and the Parquet table sink."""
