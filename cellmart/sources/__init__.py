"""Data sources and storage: feeds, CSV files, tables and the catalog."""
