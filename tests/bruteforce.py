"""A plain-Python restatement of applying complete order extracts, for checking the Spark jobs.

It reads the small test tables with pyarrow and parses bodies with the json
module, row by row, so it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _load(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def _ts(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def _dec(text):
    try:
        return Decimal(text).quantize(Decimal("0.01"))
    except (InvalidOperation, TypeError):
        return None


def complete_scopes(root):
    """{scope: (scope_time, {page: (page_row, body)})} for complete scopes."""
    seen, scopes = set(), {}
    for r in _rows(root, "order_pages"):
        if r["page_id"] in seen:
            continue
        seen.add(r["page_id"])
        body = _load(r["body"]) if r["http_status"] == 200 else None
        if not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        key = (r["run_id"], r["outlet_name"], r["window_start"], r["window_end"])
        scopes.setdefault(key, []).append((r, body))
    out = {}
    for key, pages in scopes.items():
        firsts = {(b.get("meta") or {}).get("last_page") for r, b in pages if r["page"] == 1}
        if len(firsts) != 1 or None in firsts:
            continue
        n = firsts.pop()
        lasts = {(b.get("meta") or {}).get("last_page") for r, b in pages}
        if lasts - {None} != {n}:
            continue
        by_page = {}
        for r, b in pages:
            cur = by_page.get(r["page"])
            if cur is None or (r["fetched_at"], r["page_id"]) > (cur[0]["fetched_at"], cur[0]["page_id"]):
                by_page[r["page"]] = (r, b)
        if not all(p in by_page for p in range(1, max(n, 1) + 1)):
            continue
        out[key] = (max(r["fetched_at"] for r, b in pages), {p: v for p, v in by_page.items() if p <= max(n, 1)})
    return out


def expected_headers(root, days=None, daily_day=None):
    """Header rows (id, order_date, status, total_amount, outlet_name, timestamp) after applying extracts.

    ``daily_day``: only daily scopes of that single day, records kept whole, stamped with the day.
    Otherwise every complete scope, each outlet and day taken from the newest scope covering it
    (restricted to ``days`` when given), records of that day only, stamped with the run day.
    """
    scopes = complete_scopes(root)
    supply = {}
    for key, (t, pages) in scopes.items():
        run_id, outlet, ws, we = key
        if daily_day is not None:
            if not (ws == we == daily_day) or run_id % 10 != 1:
                continue
            cands = [daily_day]
        else:
            cands = [ws + dt.timedelta(days=i) for i in range((we - ws).days + 1)]
        for d in cands:
            if days is not None and d not in days:
                continue
            if (outlet, d) not in supply or (t, run_id) > supply[(outlet, d)][0]:
                supply[(outlet, d)] = ((t, run_id), key)
    batch = {}
    for (outlet, d), ((t, run_id), key) in supply.items():
        for page, (r, body) in scopes[key][1].items():
            for i, rec in enumerate(body["data"]):
                od = _ts(rec.get("order_date"))
                if daily_day is None and (od is None or od.date() != d):
                    continue
                stamp = dt.datetime.combine(daily_day, dt.time()) if daily_day else \
                    dt.datetime.strptime(str(run_id // 10), "%Y%m%d")
                row = (str(rec.get("id")), od, rec.get("status"), _dec(rec.get("total_amount")), outlet, stamp)
                rank = (t, page, i)
                if row[0] not in batch or rank > batch[row[0]][0]:
                    batch[row[0]] = (rank, row)
    slices = set(supply)
    out = [v[1] for v in batch.values()]
    for s in _rows(root, "stored_orders"):
        od = s["order_date"]
        if od is not None and s["outlet_name"] is not None and (s["outlet_name"], od.date()) in slices:
            continue
        if s["id"] in batch:
            continue
        out.append((s["id"], od, s["status"], s["total_amount"], s["outlet_name"], s["timestamp"]))
    return sorted(out, key=lambda r: r[0])
