"""Refreshing stored monitoring datasets month by month."""

import datetime as dt

from stockframe.plans import datasets, refresh
from stockframe.session import scratch_path
from tests.compare import assert_same, canonical
from tests.feeds import order_line, purchase_line, write_feeds


def _rows(df):
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=repr)


def _stored(spark, store, frames):
    return {name: _rows(refresh.stored_dataset(spark, store, name, df)) for name, df in frames.items()}


def test_changes_match_duckdb(spark, sf001):
    assert_same(refresh.inventory_monitor_refresh(spark, sf001), sf001, refresh.INVENTORY_MONITOR_REFRESH_SQL)


def test_refreshed_tables_equal_a_full_run(spark, sf0001):
    store = scratch_path(spark, "store")
    refresh.refresh_datasets(spark, sf0001, store, "2025-06-30", dt.date(2025, 6, 30))
    assert refresh.inventory_monitor_refresh(spark, sf0001, store=store).count() > 0
    frames = datasets.build_datasets(spark, sf0001)
    assert _stored(spark, store, frames) == {name: _rows(df) for name, df in frames.items()}
    assert refresh.inventory_monitor_refresh(spark, sf0001, store=store).count() == 0


def test_emptied_month_and_untouched_months(spark, tmp_path):
    """Made-up feeds: an open purchase is received, one sale is corrected, an older month stays."""
    sales = [order_line(1, "A", 5, "2025-01-10"), order_line(2, "A", 3, "2025-02-10", channel=None)]
    before = write_feeds(spark, tmp_path / "before", order_lines=sales, purchase_orders=[purchase_line(1, "A", 9, "2025-01-01", due="2025-04-05")])
    corrected = order_line(2, "A", 4, "2025-02-10", channel=None, ingested=dt.datetime(2025, 2, 20))
    received = purchase_line(1, "A", 9, "2025-01-01", received="2025-02-25", due="2025-04-05")
    after = write_feeds(spark, tmp_path / "after", order_lines=[*sales, corrected], purchase_orders=[received])
    store = scratch_path(spark, "store")
    refresh.refresh_datasets(spark, before, store, "2025-02-28")
    january = refresh.storage.list_names(spark, f"{store}/sales/month=2025-01-01")
    changes = refresh.refresh_datasets(spark, after, store, "2025-02-28")
    february, april = dt.date(2025, 2, 1), dt.date(2025, 4, 1)
    assert sorted(tuple(row) for row in changes.collect()) == [
        ("purchase", february, 1, 0, 0),
        ("purchase_plan", april, 0, 1, 0),
        ("revenue", february, 0, 0, 1),
        ("sales", february, 0, 0, 1),
    ]
    assert refresh.storage.list_names(spark, f"{store}/sales/month=2025-01-01") == january
    frames = datasets.build_datasets(spark, after, "2025-02-28")
    assert _stored(spark, store, frames) == {name: _rows(df) for name, df in frames.items()}
    assert refresh.refresh_datasets(spark, after, store, "2025-02-28").count() == 0
