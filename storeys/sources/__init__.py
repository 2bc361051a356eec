"""Sources and sinks: table reads, CSV stacking, snapshots, spec and sales cleaning, report writes."""

from storeys.sources.tables import TABLE_NAMES, Tables, read_table

__all__ = ["TABLE_NAMES", "Tables", "read_table"]
