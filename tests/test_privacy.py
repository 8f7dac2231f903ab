"""Erasure of guests' data; the guests in these bodies are made up for the test."""

import datetime as dt
import json

import pytest

from tillflow.plans import privacy
from tillflow.sinks.warehouse import Warehouse

DAY = dt.date(2024, 9, 16)


@pytest.mark.parametrize("body, want", [
    ('{"data": [ {"order_date":"2024-09-15 23:59:59", "customer_name" : "A \\"B\\", }", "total": 1.50 } ,{"order_date":"2024-09-16 00:00:00","customer_name":"C"}], "x":1e2}',
     '{"data": [ {"order_date":"2024-09-15 23:59:59", "customer_name" : null, "total": 1.50 } ,{"order_date":"2024-09-16 00:00:00","customer_name":"C"}], "x":1e2}'),
    (' {"data":{"customer_id":12345678901234567890,"notes":"customer_name","lines":[{"customer_name":"kept"}],"customer_email":"a@b.example"}}\n',
     ' {"data":{"customer_id":null,"notes":"customer_name","lines":[{"customer_name":"kept"}],"customer_email":null}}\n'),
    ('{"data":{"order_date":"0000-00-00","customer\\u005fid":7,"customer_name":null}}', '{"data":{"order_date":"0000-00-00","customer\\u005fid":null,"customer_name":null}}'),
    ('{"data": [{"customer_name":"cut sho', ""), ('{"data": NaN}', ""), ("", ""), (None, None), ("[1]", "[1]"), ("{}", "{}"), ('{"data":[]}', '{"data":[]}'), ('{"data":[{},3]}', '{"data":[{},3]}'),
])
def test_only_old_guests_go(body, want):
    assert privacy.erased(body, DAY) == want == privacy.erased(want, DAY)


def test_all_tables_lose_old_guests(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    found = {(row.table_name, row.row_id): row.body for row in privacy.guest_data_erasure(spark, root, warehouse=warehouse).collect()}
    want = {}
    for name, key in privacy.LANDED.items():
        old, new = spark.read.parquet(f"{root}/{name}.parquet"), warehouse.read(name)
        bodies = {row[key]: row.body for row in new.collect()}
        assert sorted(new.columns) == sorted(old.columns) and new.count() == old.count()
        for row in old.collect():
            if bodies[row[key]] != row.body:
                want[name, row[key]] = bodies[row[key]]
                assert name != "api_replies" or row.path.startswith("/en/order/")
        for body in filter(None, bodies.values()):
            data = json.loads(body).get("data") if name != "api_replies" else None
            for record in data if isinstance(data, list) else [data] if data else []:
                assert (record.get("order_date") or "") >= str(DAY) or not any(record.get(field) for field in privacy.PERSONAL)
    assert found == want and {name for name, _ in found} == {*privacy.LANDED}
    for name in ("stored_orders", "stored_order_details"):
        new = warehouse.read(name)
        assert new.count() == spark.read.parquet(f"{root}/{name}.parquet").count()
        assert not new.where("(order_date is null or order_date < '2024-09-16') and customer_name is not null").count()
        assert new.where("customer_name is not null").count()
