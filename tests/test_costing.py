"""FIFO cost of goods against a row-by-row simulation of the same rules."""

import datetime as dt
import os
from collections import defaultdict, deque
from decimal import Decimal

import duckdb

from stockframe.plans.costing import fifo_cost_of_goods


def brute_force_fifo(root, today=dt.date(2025, 10, 28)):
    con = duckdb.connect()
    lines = con.execute(
        f"""SELECT sku, shipped_at, line_id, qty FROM read_parquet('{os.path.join(root, "order_lines.parquet")}')
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1"""
    ).fetchall()
    pos = con.execute(
        f"""SELECT * FROM read_parquet('{os.path.join(root, "purchase_orders.parquet")}')
        QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) = 1"""
    ).df()
    status = {r[0]: r for r in con.execute(
        f"""SELECT line_id, status FROM read_parquet('{os.path.join(root, "order_lines.parquet")}')
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1"""
    ).fetchall()}
    sales = defaultdict(list)
    for sku, shipped_at, line_id, qty in lines:
        if status[line_id][1] == "shipped" and sku is not None and shipped_at is not None and shipped_at.date() <= today:
            sales[sku].append((shipped_at, line_id, qty))
    layers = defaultdict(list)
    for r in pos.itertuples():
        if (r.status in ("received", "partial") and r.sku is not None and r.received_on is not None
                and r.qty_received == r.qty_received and r.received_on.date() <= today):
            layers[r.sku].append((r.received_on.date(), r.po_line_id, int(r.qty_received), Decimal(str(r.unit_cost))))
    out = {}
    for sku, sold in sales.items():
        pending = deque(sorted(layers.get(sku, [])))
        open_layers = deque()
        for shipped_at, line_id, qty in sorted(sold):
            month = dt.date(shipped_at.year, shipped_at.month, 1)
            cogs, uncosted = out.get((sku, month), (Decimal(0), 0))
            while pending and pending[0][0] <= shipped_at.date():
                day, _, units, cost = pending.popleft()
                open_layers.append([units, cost])
            need = max(qty, 0)
            while need > 0 and open_layers:
                take = min(need, open_layers[0][0])
                cogs += take * open_layers[0][1]
                open_layers[0][0] -= take
                need -= take
                if open_layers[0][0] == 0:
                    open_layers.popleft()
            out[(sku, month)] = (cogs, uncosted + need)
    return {k: (float(v[0]), float(v[1])) for k, v in out.items()}


def test_fifo_matches_simulation(spark, sf001):
    expected = brute_force_fifo(sf001)
    got = {(r.sku, r.month): (r.cogs, r.uncosted_qty) for r in fifo_cost_of_goods(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, (cogs, uncosted) in expected.items():
        assert abs(got[key][0] - cogs) <= 1e-6 * max(1.0, abs(cogs)), (key, got[key], cogs)
        assert got[key][1] == uncosted, (key, got[key], uncosted)


def brute_force_aging(root, today=dt.date(2025, 10, 28), last=dt.date(2025, 9, 1)):
    """Units held at each month end by age band, simulating FIFO line by line."""
    con = duckdb.connect()
    cur = "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1"
    lines = con.execute(
        f"SELECT sku, shipped_at, line_id, qty, status FROM read_parquet('{os.path.join(root, 'order_lines.parquet')}') {cur}"
    ).fetchall()
    pos = con.execute(
        f"""SELECT sku, received_on, po_line_id, qty_received FROM read_parquet('{os.path.join(root, "purchase_orders.parquet")}')
        QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) = 1"""
    ).fetchall()
    status_ok = {"received", "partial"}
    po_status = dict(con.execute(
        f"""SELECT po_line_id, status FROM read_parquet('{os.path.join(root, "purchase_orders.parquet")}')
        QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) = 1"""
    ).fetchall())
    events = defaultdict(list)
    for sku, shipped_at, line_id, qty, status in lines:
        if status == "shipped" and sku is not None and shipped_at is not None and shipped_at.date() <= today:
            events[sku].append((shipped_at.date(), 1, line_id, max(qty, 0)))
    for sku, received_on, po_line_id, qty in pos:
        if po_status[po_line_id] in status_ok and sku is not None and received_on is not None and qty is not None and received_on <= today:
            events[sku].append((received_on, 0, po_line_id, qty))
    bands = [("0-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365), ("366+", 10**9)]
    out = defaultdict(float)
    for sku, evs in events.items():
        evs.sort()
        held = deque()
        month = None
        i = 0
        layers = [e for e in evs if e[1] == 0]
        if not layers:
            continue
        month = dt.date(layers[0][0].year, layers[0][0].month, 1)
        while month <= last:
            nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
            end = nxt - dt.timedelta(days=1)
            while i < len(evs) and evs[i][0] <= end:
                day, kind, _, qty = evs[i]
                if kind == 0:
                    held.append([qty, day])
                else:
                    need = qty
                    while need > 0 and held:
                        take = min(need, held[0][0])
                        held[0][0] -= take
                        need -= take
                        if held[0][0] == 0:
                            held.popleft()
                i += 1
            for units, day in held:
                if units > 0:
                    age = (end - day).days
                    label = next(b for b, upper in bands if age <= upper)
                    out[(sku, month, label)] += units
            month = nxt
    return dict(out)


def test_aging_matches_simulation(spark, sf001):
    from stockframe.plans.aging import inventory_aging

    expected = brute_force_aging(sf001)
    got = {(r.sku, r.month, r.age_band): r.qty for r in inventory_aging(spark, sf001).collect()}
    assert got == expected
