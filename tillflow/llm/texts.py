"""Applying a function to every whole text of a table, and cutting long plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.session import checkpoint_root


def map_texts(docs: DataFrame, text: str, keep: tuple[str, ...], load: Callable[[], Callable[[str], tuple]],
              made: str) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, then what the loaded function makes of the text.

    ``load`` runs in each task and returns the function; ``made`` names the
    columns it returns, in SQL's form. A null text counts as empty. Other
    columns of ``docs`` play no part, whatever their names.
    """
    new = T.StructType.fromDDL(made)
    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, *new.fields])
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = load()
        for batch in batches:
            rows = [make(value.as_py() or "") for value in batch.column(0)]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(values, kind) for values, kind in zip(columns, types))], schema.names)

    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(run, schema)


def settled(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the session's shared checkpoint folder.

    The session's cleaner removes the files when nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()
