"""Readers and writers: Parquet tables, CSV sheets and exports, spreadsheet workbooks."""
