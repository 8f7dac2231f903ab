"""A folder of Parquet tables whose changes show all at once.

Nothing is ever overwritten. Each write puts its rows into a folder of its own,
a version of the table, and a small file says which versions make up every
table. A load that changes several tables publishes that file once, at its end,
so readers see all of the load or nothing of it, and a load that stops halfway
leaves everything as it was. What a reader has opened stays readable.

Replacing partitions writes only their new rows. Then a list of partitions, one
row each, tells which version holds which partition; partitions left without
rows are simply not on it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition columns are derived and never null, so every partition can be
# named and replaced; the data columns (outlet_name, order_date) stay in the
# files unchanged.
ORDER_PARTITIONS = ("outlet_part", "order_month")
CATALOG_PARTITIONS = ("outlet_part",)


# Partition value of rows whose outlet or order date is null.
NO_VALUE = "__none__"


def outlet_part(outlet) -> F.Column:
    col = F.col(outlet) if isinstance(outlet, str) else outlet
    return F.coalesce(col, F.lit(NO_VALUE))


def order_month(day_or_ts) -> F.Column:
    """Partition value of an order table row: 'yyyy-MM' of its order date."""
    col = F.col(day_or_ts) if isinstance(day_or_ts, str) else day_or_ts
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit(NO_VALUE))


def with_order_partitions(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    return df.withColumn("outlet_part", outlet_part("outlet_name")).withColumn("order_month", order_month(date_col))


def with_catalog_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("outlet_part", outlet_part("outlet_name"))


def without_partitions(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ("outlet_part", "order_month") if c in df.columns])


VERSION = "version"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = uuid.uuid4().hex[:12]
        self._changed: dict | None = None  # tables as a load in progress leaves them

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, path: str):
        """A path and its file system, wherever the warehouse is."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def has_path(self, path: str) -> bool:
        found, files = self._hadoop(path)
        return files.exists(found)

    # Which versions make up the tables

    def _published(self) -> list[str]:
        folder, files = self._hadoop(self.path("_published"))
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(name for name in names if name.endswith(".json"))

    def _tables(self) -> dict:
        """By table: its schema, partition columns, versions, and its list of partitions if one is needed."""
        if self._changed is not None:
            return self._changed
        names = self._published()
        if not names:
            return {}
        path, files = self._hadoop(self.path(f"_published/{names[-1]}"))
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish every change made inside at its end; after an error, none."""
        if self._changed is not None:  # part of a larger change
            yield
            return
        self._changed = self._tables()
        try:
            yield
            self._publish(self._changed)
        finally:
            self._changed = None

    def _publish(self, tables: dict) -> None:
        """Write the file aside and give it its name last, so that it is only ever seen whole."""
        number = int(self._published()[-1].split(".")[0]) + 1 if self._published() else 1
        aside, files = self._hadoop(self.path(f"_published/{self.run}-{number}.tmp"))
        stream = files.create(aside)
        stream.write(bytearray(json.dumps(tables), "utf-8"))
        stream.close()
        if not files.rename(aside, self._hadoop(self.path(f"_published/{number:09d}.json"))[0]):
            raise RuntimeError(f"another load has published to {self.root} meanwhile")

    def exists(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str) -> DataFrame:
        """A table as it is now; later loads don't change what is read from it."""
        entry = self._tables()[name]
        schema = T.StructType.fromJson(entry["schema"])
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())])).parquet(self.path(name))
        rows = rows.where(F.col(VERSION).isin(entry["versions"]))
        if entry["partitions"]:
            rows = rows.join(self.spark.read.parquet(self.path(entry["partitions"])), [*entry["by"], VERSION], "left_semi")
        return rows.select(schema.names)

    def _write(self, name: str, df: DataFrame, by: tuple) -> str:
        """Write a new version; the rows of a partition are brought together first, large partitions in several tasks."""
        version = uuid.uuid4().hex[:12]
        path = f"{self.path(name)}/{VERSION}={version}"
        if by:
            df.hint("rebalance", *map(F.col, by)).write.partitionBy(*by).parquet(path)
        else:
            df.write.parquet(path)
        return version

    def _set(self, name: str, schema: T.StructType, by: tuple, versions: list[str], partitions: str | None = None) -> DataFrame:
        with self.together():
            self._changed[name] = {"schema": schema.jsonValue(), "by": list(by), "versions": versions, "partitions": partitions}
            return self.read(name)

    def _partitions(self, name: str, entry: dict, versions: list[str]) -> DataFrame:
        """The partitions in some versions of a table, one row each."""
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*entry["by"], VERSION)])
        return self.spark.read.schema(schema).parquet(self.path(name)).where(F.col(VERSION).isin(versions)).distinct()

    # Changes

    def overwrite(self, name: str, df: DataFrame, partition_by: tuple = ()) -> DataFrame:
        """Replace the whole table with ``df``, which may read it."""
        return self._set(name, df.schema, partition_by, [self._write(name, df, partition_by)])

    def append(self, name: str, df: DataFrame, partition_by: tuple = ()) -> DataFrame:
        """Add rows to a table; columns go by name, and those that one side lacks are null there."""
        if not self.exists(name):
            return self.overwrite(name, df, partition_by)
        entry, version = self._tables()[name], self._write(name, df, partition_by)
        partitions = entry["partitions"]
        if partitions:
            more = self._partitions(name, entry, [version])
            partitions = self._list(name, self.spark.read.parquet(self.path(partitions)).unionByName(more))
        return self._set(name, _merged(entry, df.schema), partition_by, [*entry["versions"], version], partitions)

    def replace_partitions(self, name: str, new_rows: DataFrame, touched: DataFrame, partition_by: tuple) -> DataFrame:
        """Replace the ``touched`` partitions by ``new_rows``, which may read the table; others stay as they are.

        ``new_rows`` must hold the complete new content of the touched
        partitions. ``touched`` lists partition values, one row each.
        """
        if not self.exists(name):
            return self.overwrite(name, new_rows, partition_by)
        entry = self._tables()[name]
        old = (self.spark.read.parquet(self.path(entry["partitions"])) if entry["partitions"]
               else self._partitions(name, entry, entry["versions"]))
        version = self._write(name, new_rows, partition_by)
        kept = old.join(touched.select(*partition_by), list(partition_by), "left_anti")
        partitions = self._list(name, kept.unionByName(self._partitions(name, entry, [version])))
        return self._set(name, _merged(entry, new_rows.schema), partition_by, [*entry["versions"], version], partitions)

    def _list(self, name: str, partitions: DataFrame) -> str:
        path = f"_partitions/{name}-{uuid.uuid4().hex[:12]}"
        partitions.coalesce(1).write.parquet(self.path(path))
        return path

    # Data of one run

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to this run's staging folder and read it back (cuts lineage)."""
        path = f"{self._staging()}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _staging(self) -> str:
        return f"{self.root}/_staging/{self.run}"

    def drop_staging(self) -> None:
        """Remove what this run has staged, once every table is written; later stages start anew."""
        path, files = self._hadoop(self._staging())
        files.delete(path, True)


def _merged(entry: dict, schema: T.StructType) -> T.StructType:
    """The table's columns, then new ones."""
    old = T.StructType.fromJson(entry["schema"])
    return T.StructType([*old.fields, *(field for field in schema.fields if field.name not in old.names)])
