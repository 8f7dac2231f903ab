"""Column expressions: JSON access and value cleaning, all JVM-side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def try_cast(value, dtype: str) -> Column:
    """Cast that gives null instead of failing on values that do not convert."""
    col = F.col(value) if isinstance(value, str) else value
    return col.try_cast(dtype)


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are used.

    Spark copies a column's expression into every filter on it, so costly ones,
    like reading JSON, would run again for each.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that grows with the data: both sides are shuffled, and it is never copied to every task.

    Spark guesses sizes from compressed files. Ids compress so well that it
    would gather millions of them on the driver.
    """
    return df.hint("merge")
