"""Readers: Parquet source tables, Latin-1 CSV bound by header name, workbooks and snapshots."""

from zipmart.sources.tables import Sources, read_sources, read_table

__all__ = ["Sources", "read_sources", "read_table"]
