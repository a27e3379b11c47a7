"""Data sources and storage: input tables, delivered files, published tables and run logs."""
