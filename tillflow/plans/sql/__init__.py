"""DuckDB statements stating what some jobs return, over views named after the tables.

They are an independent, single-machine restatement used to test the Spark
jobs on small data; ``{pairs}`` and ``{latest}`` expand to shared preludes (record fields of
usable pages; newest usable order documents and their items).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def statement(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    for part in ("pairs", "latest", "legacy", "catalog", "cdocs", "scopes"):
        shared = (_DIR / f"_{part}.sql").read_text().split("\n", 1)[1].rstrip()
        text = text.replace("{" + part + "}", shared)
        if part == "cdocs":
            text = text.replace("{cdocs_body}", shared.replace("WITH ", "", 1))
    return text.replace("{declared}", _declared_case()).replace("{close_order_columns}", _conform_columns())


def _declared_case() -> str:
    """SQL deciding whether a record key is a declared column of its entity's table."""
    from tillflow.schemas import TABLES
    arms = []
    for entity in ("close_order", "products", "products_combo"):
        names = ", ".join(f"'{n}'" for n in TABLES[entity].names)
        arms.append(f"WHEN entity = '{entity}' THEN key_name IN ({names})")
    return "(CASE " + " ".join(arms) + " ELSE false END)"


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")}


def _conform_columns() -> str:
    """Plain by-name conversion of record fields to the declared header columns."""
    from pyspark.sql import types as T

    from tillflow.schemas import TABLES
    out = []
    for f in TABLES["close_order"].struct.fields:
        v = f"json_extract_string(rec, '$.{f.name}')"
        if f.name == "outlet_name":
            v = "page_outlet"
        t = f.dataType
        if isinstance(t, T.StringType):
            e = v
        elif isinstance(t, (T.IntegerType, T.LongType)):
            kind = "INTEGER" if isinstance(t, T.IntegerType) else "BIGINT"
            e = (f"CASE WHEN regexp_full_match(trim({v}), '-?\\d+(\\.0+)?') "
                 f"THEN try_cast(regexp_extract({v}, '^(-?\\d+)', 1) AS {kind}) END")
        elif isinstance(t, T.DecimalType):
            e = f"try_cast(trim({v}) AS DECIMAL({t.precision},{t.scale}))"
        elif isinstance(t, T.TimestampNTZType):
            e = (f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                 f"THEN try_cast({v} AS TIMESTAMP) END")
        elif isinstance(t, T.DateType):
            e = f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({v} AS DATE) END"
        else:
            raise TypeError(t)
        out.append(f"{e} AS {f.name}")
    return ",\n  ".join(out)
