"""Unnesting JSON collections held as text."""

from pyspark.sql import functions as F

from tillflow.operators.unnest import combo_components, order_lines, unnest_json, unnest_json_nested


def test_unnest_array_object_and_empties(spark):
    rows = [(1, '[{"a":1},{"b":2}]'), (2, '{"x":[1],"y":{"k":"v"}}'), (3, None), (4, "[]"), (5, "{}"), (6, "7")]
    df = spark.createDataFrame(rows, "id int, t string")
    got = sorted(tuple(r) for r in unnest_json(df, "t", keep=("id",)).collect())
    assert got == [(1, "0", '{"a":1}'), (1, "1", '{"b":2}'), (2, "x", "[1]"), (2, "y", '{"k":"v"}')]


def test_unnest_nested_both_forms(spark):
    rows = [(1, '[[{"id":1}],[{"id":2},{"id":3}]]'), (2, '{"10":[{"id":4}],"11":[]}'), (3, '[5, [6]]')]
    df = spark.createDataFrame(rows, "id int, t string")
    got = sorted(tuple(r) for r in unnest_json_nested(df, "t", keep=("id",)).collect())
    assert got == [(1, "0", "0", '{"id":1}'), (1, "1", "0", '{"id":2}'), (1, "1", "1", '{"id":3}'),
                   (2, "10", "0", '{"id":4}'), (3, "1", "0", "6")]


def test_strings_keep_their_quotes_and_are_never_unnested(spark):
    rows = [(1, '["a\\"b", "[1,2]", 5, null, true]'), (2, '{"x":"{}","y":"7","z":7}'), (3, '["[1,2]",["q"]]')]
    df = spark.createDataFrame(rows, "id int, t string")
    got = sorted(tuple(r) for r in unnest_json(df.where("id < 3"), "t", keep=("id",)).collect())
    assert got == [(1, "0", '"a\\"b"'), (1, "1", '"[1,2]"'), (1, "2", "5"), (1, "3", None), (1, "4", "true"),
                   (2, "x", '"{}"'), (2, "y", '"7"'), (2, "z", "7")]
    assert [tuple(r) for r in unnest_json_nested(df.where("id = 3"), "t").collect()] == [("1", "0", '"q"')]


def test_order_lines_types_and_odd_values(spark):
    # made-up order items: text qty, empty discount, grouped display amounts, zero datetime, nested products
    items = ('[{"id": 9001, "sales_order_id": 101, "product_id": 7, "qty": "2", "price": "15000.00", '
             '"amount": "30000.00", "fprice": "15.000", "famount": "1.250.000", "discount": "", "note": "  a\\"b ", '
             '"status": "A", "modified_time": "0000-00-00 00:00:00", "products": [{"id": 1}]}]')
    df = spark.createDataFrame([(1, items), (2, None), (3, "[]")], "doc int, items string")
    rows = order_lines(df, "items", keep=("doc",)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.sales_order_id, r.qty, str(r.price), str(r.fprice), str(r.famount)) == \
        ("9001", "101", 2, "15000.00", "15000.00", "1250000.00")
    assert r.discount is None and r.modified_time is None and r.note == '  a"b ' and r.products == '[{"id":1}]'


def test_combo_components_modes(spark):
    items = '{"10": [{"id": 1, "product_combo_id": 5, "product_id": 7, "qty": ""}]}'
    df = spark.createDataFrame([(5, items)], "doc int, items string")
    safe = combo_components(df, "items", keep=("doc",)).first()
    compat = combo_components(df, "items", keep=("doc",), mode="compat").first()
    assert (safe.id, safe.product_id, safe.qty) == (1, 7, None)
    assert compat.qty == 0
