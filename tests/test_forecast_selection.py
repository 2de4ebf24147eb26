"""The back-test equals separate runs of each forecast, one per past month."""

import pytest

from stockframe.plans import forecasts
from stockframe.plans.calendar import add_months, month_of
from stockframe.plans.datasets import sales_monthly
from stockframe.plans.sales_reports import units_by_sku_month

TODAY = "2025-10-28"


def test_equals_six_separate_runs(spark, sf0001):
    units = {}
    for row in units_by_sku_month(sales_monthly(spark, sf0001, TODAY)).collect():
        units[row.sku, row.month] = row.qty
    now = month_of(TODAY)
    skus = {sku for sku, month in units if month < now}
    forecast = {}
    for back in range(7):
        month = add_months(now, -back)
        for method, query in (("smoothing", forecasts.exp_smoothing_forecast), ("croston", forecasts.croston_forecast)):
            for row in query(spark, sf0001, month.isoformat()).collect():
                forecast[method, row.sku, month] = row.forecast
        for sku in skus:
            forecast["mean_3m", sku, month] = sum(units.get((sku, add_months(month, -i)), 0.0) for i in (1, 2, 3)) / 3
    got = {row.sku: row for row in forecasts.forecast_method_selection(spark, sf0001, TODAY).collect()}
    assert got.keys() == skus
    for sku, row in got.items():
        errors = {}
        for method in forecasts.METHODS:
            months = [add_months(now, -i) for i in range(1, 7)]
            errors[method] = sum(abs(forecast.get((method, sku, m), 0.0) - units.get((sku, m), 0.0)) for m in months) / 6
            assert row[f"mae_{method}"] == pytest.approx(errors[method], abs=1e-9)
        best = min(forecasts.METHODS, key=lambda m: round(errors[m], 6))
        assert (row.method, row.forecast) == (best, pytest.approx(forecast.get((best, sku, now), 0.0)))
