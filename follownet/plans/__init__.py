"""End-to-end jobs, incremental tables and per-table reports."""
