"""Data sources and sinks: CSV exports, snapshots, the warehouse and SQL databases."""
