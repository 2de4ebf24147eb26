"""Stock positions, plans and balances on made-up feeds with results worked out by hand or row by row."""

import datetime as dt
import random

import pytest

from stockframe.plans import file_sets, monitor_table, partner_stock, replenishment, stock_positions
from stockframe.plans.datasets import DatasetFailed, build_datasets
from tests.feeds import at, day, order_line, purchase_line, write_feeds

TODAY = "2025-10-28"


def _made_up_events(seed):
    """Counts and movements of two SKUs at two places over a few days, many on the same day."""
    rng = random.Random(seed)
    days = [f"2025-09-{d:02d}" for d in range(1, 13)]
    orders = [
        order_line(i, rng.choice("AB"), rng.randint(1, 5), rng.choice(days), rng.choice([101, 102])) for i in range(40)
    ]
    receipts = [
        purchase_line(i, rng.choice("AB"), rng.randint(1, 20), "2025-08-01", rng.choice(days), warehouse=rng.choice([101, 102]))
        for i in range(15)
    ]
    moves = []
    for i in range(12):
        source = rng.choice([101, 102])
        arrived = rng.choice([None, at("2025-09-11")])
        moves.append((i, rng.choice("AB"), source, 203 - source, at(rng.choice(days)), arrived, rng.randint(1, 9), "shipped"))
    counts = [
        (i, rng.choice("AB"), rng.choice([101, 102]), day(d := rng.choice(days)), at(d), rng.choice([None, 0, 7, 30]), "cycle")
        for i in range(14)
    ]
    return orders, receipts, moves, counts


def _effects(orders, receipts, moves):
    """(sku, place, day, kind, units) of every movement, one by one."""
    for row in orders:
        yield row[2], row[4], row[6].date(), "sold", row[7]
    for row in receipts:
        yield row[2], row[4], row[7], "received", row[9]
    for _, sku, source, target, shipped, arrived, qty, _ in moves:
        yield sku, source, shipped.date(), "moved_out", qty
        if arrived:
            yield sku, target, arrived.date(), "moved_in", qty


SIGN = {"received": 1, "moved_in": 1, "sold": -1, "moved_out": -1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_positions_and_shrinkage_follow_the_events(spark, tmp_path, seed):
    orders, receipts, moves, counts = _made_up_events(seed)
    root = write_feeds(spark, tmp_path, order_lines=orders, purchase_orders=receipts, transfers=moves, stock_counts=counts)
    effects = list(_effects(orders, receipts, moves))
    standing = {}
    for row in sorted(counts, key=lambda c: (c[3], c[4], c[0])):
        if row[5] is not None:
            standing.setdefault((row[1], row[2]), {})[row[3]] = row[5]

    def rolled(key, after, until):
        return sum(SIGN[kind] * n for sku, place, d, kind, n in effects if (sku, place) == key and after < d <= until)

    want = {}
    for key in {e[:2] for e in effects} | standing.keys():
        last = max(standing.get(key, {}), default=None)
        start = standing[key][last] if last else 0
        want[key] = (last, start + rolled(key, last or dt.date.min, day(TODAY)))
    got = stock_positions.stock_position_by_location(spark, root, TODAY).collect()
    assert {(r.sku, r.warehouse_id): (r.counted_on, r.on_hand) for r in got} == want

    want = {}
    for key, figures in standing.items():
        days = sorted(figures)
        for before, now in zip(days, days[1:]):
            want[*key, now] = (before, figures[now] - figures[before] - rolled(key, before, now))
    got = stock_positions.stock_shrinkage(spark, root, TODAY).collect()
    assert {(r.sku, r.warehouse_id, r.counted_on): (r.previous_on, r.variance) for r in got} == want
    assert all(r.variance_value is None for r in got)  # the product master is empty


def test_replenishment_by_hand(spark, tmp_path):
    orders = [order_line(1, "A", 12, "2025-03-05"), order_line(2, "A", 24, "2025-06-05"), order_line(3, "N", 6, "2025-09-30")]
    orders.append(order_line(4, "OLD", 9, "2023-01-05"))
    purchases = [
        purchase_line(1, "A", 50, "2025-01-01", "2025-01-31"),
        purchase_line(2, "A", 5, "2025-02-10", "2025-02-01"),  # received before it was ordered
        purchase_line(3, "A", 7, "2025-10-01", due="2025-11-15"),
        purchase_line(4, "A", 9, "2025-10-01", due="2025-11-15", status="cancelled"),
    ]
    plan = replenishment.replenishment_plan(spark, write_feeds(spark, tmp_path, order_lines=orders, purchase_orders=purchases), TODAY)
    rows = {row.sku: row for row in plan.collect()}
    assert rows.keys() == {"A", "N"}
    a, new = rows["A"], rows["N"]
    assert (a.on_hand, a.on_order, a.avg_demand, a.lead_days) == (19.0, 7.0, 3.0, 30.0)
    spread = ((12 - 3) ** 2 + (24 - 3) ** 2 + 10 * 3**2) / 11
    assert a.sd_demand == pytest.approx(spread**0.5)
    assert a.order_qty == pytest.approx(max(0.0, 3.0 + 1.65 * spread**0.5 - 26))
    # Never received: the lead time of all received lines applies, and stock is below zero.
    assert (new.on_hand, new.on_order, new.lead_days) == (-6.0, 0.0, 30.0)
    assert new.order_qty == pytest.approx(0.5 + 1.65 * (((6 - 0.5) ** 2 + 11 * 0.25) / 11) ** 0.5 + 6)


def test_replenishment_without_any_receipt_is_unknown(spark, tmp_path):
    root = write_feeds(spark, tmp_path, order_lines=[order_line(1, "A", 12, "2025-03-05")])
    [row] = replenishment.replenishment_plan(spark, root, TODAY).collect()
    assert (row.on_hand, row.lead_days, row.reorder_point, row.order_qty) == (-12.0, None, None, None)


def test_partner_balance_with_months_on_one_side(spark, tmp_path):
    loaded = at("2025-05-01")
    orders = [order_line(1, "A", 10, "2025-01-05", channel=" Wholesale"), order_line(2, "A", 4, "2025-01-06", channel="retail")]
    # Made-up partner rows: only the last forms need the extra month format.
    reports = [
        (1, "A", "wholesale", "2025-02", "3", None, "p.csv", loaded),
        (1, "A", "wholesale", "2025-02", "3", None, "p.csv", at("2025-06-01")),
        (2, "A", None, " mar-2025", "4.5", None, "p.csv", loaded),
        (3, "A", "x", "MAR-2025", "1", None, "p.csv", loaded),
        (4, "A", "x", "March-2025", "100", None, "p.csv", loaded),
        (5, "A", "x", "2025-12", "100", None, "p.csv", loaded),
        (6, "A", "Others", "2025-02", "100", None, "p.csv", loaded),
        (7, "A", "x", "2025-02", "inf", None, "p.csv", loaded),
    ]
    root = write_feeds(spark, tmp_path, order_lines=orders, partner_reports=reports)
    rows = partner_stock.partner_stock_balance(spark, root, TODAY).orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (day("2025-01-01"), 10.0, 0.0, 10.0),
        (day("2025-02-01"), 0.0, 3.0, 7.0),
        (day("2025-03-01"), 0.0, 5.5, 1.5),
    ]


def test_monitor_table_keeps_every_total(spark, sf0001):
    table = monitor_table.inventory_monitor_table(spark, sf0001, TODAY)
    totals = table.groupBy().sum().collect()[0]
    for name, df in build_datasets(spark, sf0001, TODAY).items():
        kept = monitor_table.exclude_channels(df)
        want = kept.groupBy().sum(df.columns[-1]).collect()[0][0]
        assert totals[f"sum({monitor_table.MEASURE_COLUMNS[name]})"] == pytest.approx(want)
    keys = [(r.sku, r.channel is None, r.channel or "", r.month) for r in table.collect()]
    assert keys == sorted(keys) and len(keys) == len(set(keys))


def test_each_dataset_equals_its_file_run_alone(spark, sf0001):
    everything = file_sets.feed_quantities(spark, sf0001, TODAY)
    for name, path in file_sets.QUANTITY_FILES.items():
        alone, report = file_sets.load_file_set(spark, {name: path}, {"today": TODAY})
        rows = sorted(map(tuple, alone[name].collect()), key=repr)
        assert rows == sorted((tuple(r)[1:] for r in everything.where(everything.dataset == name).collect()), key=repr)
        assert tuple(report.collect()[0]) == (name, path.name, len(rows), 2)


def test_file_set_defaults_to_the_current_date_and_names_failures(spark, tmp_path):
    dated, fails, unused = (tmp_path / name for name in ("1.date.sql", "2.fails.sql", "3.unused.sql"))
    dated.write_text("SELECT :today AS d, typeof(:today) AS t, typeof(:n) AS n", encoding="utf-8")
    fails.write_text("SELECT raise_error(concat('no ', id)) AS e FROM range(1)", encoding="utf-8")
    unused.write_text("SELECT 1 AS one", encoding="utf-8")
    for given in ({"n": 3}, {"n": 3, "today": None}):
        frames, _ = file_sets.load_file_set(spark, {"dated": dated}, given)
        assert tuple(frames["dated"].collect()[0]) == (dt.date.today(), "date", "double")
    output = tmp_path / "out"
    with pytest.raises(DatasetFailed, match="'stock'"):  # it fails only when it runs
        file_sets.load_file_set(spark, {"a": unused, "stock": fails, "z": unused}, output=str(output))
    assert (output / "a").is_dir() and not (output / "z").exists()


def test_monitor_table_deals_rows_out_before_summing_them(spark):
    rows = spark.createDataFrame([("A", dt.date(2025, 5, 1), 2.0)] * 2, "sku STRING, month DATE, qty DOUBLE")
    table = monitor_table.side_by_side({"purchase": rows, "invent_eom": rows})
    assert [(r["purchase_qty"], r["on_hand"], r["sales_qty"]) for r in table.collect()] == [(4.0, 4.0, 0.0)]
    plan = table._jdf.queryExecution().sparkPlan().toString()
    summed, dealt = plan.split("Exchange hashpartitioning", 1)
    assert "HashAggregate" in summed and "Aggregate" not in dealt
