"""Forecasts for SKUs about to launch."""

import datetime as dt
import os

import pytest

from stockframe.models import launches
from stockframe.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir
from tests.feeds import order_line, write_feeds


def test_beats_category_median_on_held_out_launches(spark):
    root = os.path.join(data_dir(), "sf0.1")
    table = launches.launches(spark, root).where("first_qty IS NOT NULL").toPandas()
    latest = max(table["launch_month"])
    held_from = dt.date(latest.year - 1, latest.month + 1, 1) if latest.month < 12 else dt.date(latest.year, 1, 1)
    held = table[table["launch_month"] >= held_from]
    assert len(held) >= 100
    known = launches.launches(spark, root, today=held_from).where("first_qty IS NOT NULL")
    factors = launches.fit_factors(known)
    model = launches.predict_first_demand(spark.createDataFrame(held), factors).toPandas()
    past = known.toPandas()
    key = lambda frame: frame["category"].fillna("<none>")
    medians = past.groupby(key(past))["first_qty"].median()
    baseline = key(held).map(medians).fillna(past["first_qty"].median())
    error = (model["forecast_qty"] - model["first_qty"]).abs().mean()
    assert error <= 0.9 * (baseline - held["first_qty"]).abs().mean()


def test_one_row_per_coming_launch(spark, sf0001):
    rows = launches.new_sku_demand_forecast(spark, sf0001).collect()
    coming = read_table(spark, sf0001, "skus").where("launch_date >= '2025-10-01'").select("sku").collect()
    assert sorted(r.sku for r in rows) == sorted(r.sku for r in coming)
    assert all(r.forecast_qty >= 0 and r.launch_month.day == 1 for r in rows)


@pytest.mark.parametrize("sold, expected", [([], 0.0), ([order_line(1, "NEW", 4, "2025-09-10")], 2.0)])
def test_without_past_launches(spark, tmp_path, sold, expected):
    """A made-up SKU that launches next month, with and without early orders."""
    names = [column.split()[0] for column in SCHEMAS["skus"].replace("12,2", "12").split(", ")]
    sku = {"sku": "NEW", "launch_date": dt.date(2025, 11, 15)}
    root = write_feeds(spark, tmp_path, order_lines=sold, skus=[tuple(sku.get(name) for name in names)])
    assert [tuple(r) for r in launches.new_sku_demand_forecast(spark, root).collect()] == [("NEW", dt.date(2025, 11, 1), expected)]
