"""Typed sources and sinks: Parquet tables, JDBC, JSON request bodies, CSV and JSON exports."""

from cadence.sources.tables import load_table, scan_table, write_table, write_partitioned

__all__ = ["load_table", "scan_table", "write_table", "write_partitioned"]
