"""Versions of warehouse tables, on rows made up for the tests."""

import pytest

from tillflow.sinks.warehouse import Warehouse

KEYS = ("outlet_name", "order_month")


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def frame(spark, *rows):
    return spark.createDataFrame(rows, "id int, outlet_name string, order_month string")


def ids(table):
    return sorted(row.id for row in table.collect())


def test_partitions_are_replaced_emptied_and_filled_again(spark, wh):
    wh.overwrite("t", frame(spark, (1, "A", "2024-09"), (2, "A", "2024-08"), (3, "B", "2024-09")), KEYS)
    touched = frame(spark, (0, "A", "2024-09"), (0, "A", "2024-08"))
    assert ids(wh.replace_partitions("t", frame(spark, (4, "A", "2024-08")), touched, KEYS)) == [3, 4]
    assert ids(wh.append("t", frame(spark, (5, "A", "2024-09"), (6, "B", "2024-09")), KEYS)) == [3, 4, 5, 6]
    assert ids(wh.replace_partitions("t", frame(spark).limit(0), touched, KEYS)) == [3, 6]
    # New rows may come from the table itself.
    assert ids(wh.replace_partitions("t", wh.read("t").where("id = 3"), frame(spark, (0, "B", "2024-09")), KEYS)) == [3]
    assert ids(wh.overwrite("t", wh.read("t").limit(0), KEYS)) == []
    assert wh.read("t").columns == ["id", *KEYS]


def test_changes_show_together_or_not_at_all(spark, wh):
    reader = Warehouse(spark, wh.root)
    with wh.together():
        wh.overwrite("headers", frame(spark, (1, "A", "x")))
        wh.overwrite("lines", frame(spark, (10, "A", "x")))
        assert ids(wh.read("headers")) == [1] and not reader.exists("headers")
    opened = reader.read("headers")
    with pytest.raises(ZeroDivisionError), wh.together():
        wh.overwrite("headers", frame(spark, (2, "A", "x")))
        1 / 0
    assert ids(reader.read("headers")) == ids(wh.read("headers")) == [1] and ids(reader.read("lines")) == [10]
    wh.overwrite("headers", frame(spark, (3, "A", "x")))
    assert ids(reader.read("headers")) == [3] and ids(opened) == [1]


def test_added_rows_may_have_other_columns(spark, wh):
    wh.append("t", spark.createDataFrame([(1, "a")], "id int, old string"))
    found = wh.append("t", spark.createDataFrame([("b", 2)], "new string, id int"))
    assert found.columns == ["id", "old", "new"] and sorted(map(tuple, found.collect())) == [(1, "a", None), (2, None, "b")]
