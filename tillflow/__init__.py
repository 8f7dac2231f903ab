"""tillflow: load and prepare multi-outlet point-of-sale data with Spark.

The library turns landed responses of a paged point-of-sale API (order lists,
order documents, catalog pages and documents) into typed warehouse tables, and
refreshes any outlet and day range repeatably: as a daily load, a backfill, or
an incremental stream. Everything is expressed with DataFrames so Catalyst can
prune, push down and plan the work; tables are Parquet partitioned by outlet
(and month for order tables).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
