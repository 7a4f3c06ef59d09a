"""Readers for loaded tables, survey CSV files and inventory workbooks."""
