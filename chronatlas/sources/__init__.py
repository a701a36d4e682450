"""Readers for tables, databases and folders of GeoJSON files."""
