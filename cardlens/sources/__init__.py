"""I/O for Parquet folders, CSV deliveries, warehouse tables, databases and scratch space."""
