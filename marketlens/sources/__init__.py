"""Readers and writers: the Parquet lake, CSV at the edges, and stored stage tables."""
