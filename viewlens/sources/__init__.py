"""Readers for the project tables, harvested pages and export files."""
