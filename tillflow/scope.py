"""Load scope: an optional outlet and an inclusive business-day window."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """``outlet=None`` means every outlet; a missing bound leaves that side open.

    Days compare whole: a datetime anywhere on a day in the window matches.
    The predicate is built from literals so it reaches the Parquet scan.
    """

    outlet: str | None = None
    start: dt.date | None = None
    end: dt.date | None = None

    def day_predicate(self, date_col: str | Column) -> Column:
        day = F.to_date(F.col(date_col) if isinstance(date_col, str) else date_col)
        pred = F.lit(True)
        if self.start is not None:
            pred = pred & (day >= F.lit(self.start))
        if self.end is not None:
            pred = pred & (day <= F.lit(self.end))
        return pred

    def outlet_predicate(self, outlet_col: str | Column = "outlet_name") -> Column:
        if self.outlet is None:
            return F.lit(True)
        col = F.col(outlet_col) if isinstance(outlet_col, str) else outlet_col
        return col == F.lit(self.outlet)

    def predicate(self, date_col="order_date", outlet_col="outlet_name") -> Column:
        """True inside the scope; null when a needed value is null (treat as no match)."""
        return self.day_predicate(date_col) & self.outlet_predicate(outlet_col)

    def outside(self, date_col="order_date", outlet_col="outlet_name") -> Column:
        """Rows a delete of this scope keeps: those not provably inside it."""
        return ~F.coalesce(self.predicate(date_col, outlet_col), F.lit(False))
