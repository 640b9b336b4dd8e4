"""Readers and writers for the input tables and the stores the jobs keep."""

from cadence.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
