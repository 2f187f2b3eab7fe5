"""Sources and sinks: landed tables, report pages, recorded reports and extract files."""

from admetrics.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
