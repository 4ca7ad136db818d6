"""Table sources: declared schemas and the table catalog."""

from ledgerline.sources.schemas import TABLE_DDL, table_schema
from ledgerline.sources.tables import Tables, conform, read_table, table_path

__all__ = ["TABLE_DDL", "Tables", "conform", "read_table", "table_path", "table_schema"]
