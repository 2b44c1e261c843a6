"""Sources and sinks: parquet tables, workbook cells, CSV exports, CSV files."""
