"""Warehouse storage: Parquet tables partitioned by outlet (and month for orders)."""
