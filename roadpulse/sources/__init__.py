"""Typed reads of the input tables, snapshots and exports."""

from roadpulse.sources.schemas import SCHEMAS
from roadpulse.sources.tables import load, read_table

__all__ = ["SCHEMAS", "load", "read_table"]
