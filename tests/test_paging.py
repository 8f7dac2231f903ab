"""Extract completeness and sequential paging on made-up landed pages."""

import datetime as dt
import json

from tillflow.sources.paging import ORDER_SCOPE, paged_read, scope_status

DAY = dt.date(2024, 9, 9)
T0 = dt.datetime(2024, 9, 9, 15, 0, 0)


def page(pid, run, page_no, last, records=1, status=200, body=None, minute=0):
    # made-up list envelope for the test
    if body is None:
        body = json.dumps({"data": [{"id": i} for i in range(records)], "links": {"next": None},
                           "meta": {"current_page": page_no, "last_page": last, "per_page": 100}, "status": 200})
    return (pid, run, "daily", "OUTLET A", DAY, DAY, page_no, 100, T0 + dt.timedelta(minutes=minute), status, body)


SCHEMA = ("page_id bigint, run_id bigint, run_kind string, outlet_name string, window_start date, window_end date, "
          "page int, per_page int, fetched_at timestamp_ntz, http_status int, body string")


def status_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.run_id: (r.complete, r.last_page) for r in scope_status(df, ORDER_SCOPE).collect()}


def test_completeness_cases(spark):
    rows = [
        page(1, 10, 1, 1, records=0),                       # empty window: one page, no records
        page(2, 20, 1, 3), page(3, 20, 2, 3), page(4, 20, 3, 3, records=50),   # 250 records over 3 pages
        page(5, 30, 1, 2), page(6, 30, 2, 2, status=500, body='{"error": "x"}'),  # page 2 failed
        page(7, 40, 1, 2), page(8, 40, 2, 3),               # page 2 reports another last page
        page(9, 50, 1, 2), page(10, 50, 2, 2, body='{"data": [{"id": 1}'),     # page 2 cut short
        page(11, 60, 1, 2), page(12, 60, 2, 2, status=500, body="{}"), page(13, 60, 2, 2, minute=5),  # refetched
        page(14, 70, 1, 2), page(14, 70, 1, 2), page(15, 70, 2, 2),           # a row landed twice
    ]
    got = status_of(spark, rows)
    assert got == {10: (True, 1), 20: (True, 3), 30: (False, 2), 40: (False, 2), 50: (False, 2),
                   60: (True, 2), 70: (True, 2)}


def test_paged_read_stops_at_first_gap(spark):
    rows = [page(1, 10, 1, 3), page(2, 10, 2, 3), page(3, 10, 4, 4),   # page 3 never came
            page(4, 20, 1, 1), page(5, 20, 2, 2)]                       # page 1 says one page
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.run_id, r.page) for r in paged_read(df, ORDER_SCOPE).collect())
    assert got == [(10, 1), (10, 2), (20, 1)]
