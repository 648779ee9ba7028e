"""Readers and writers for Parquet datasets, CSV sheets, downloaded shards and incrementally updated tables."""
