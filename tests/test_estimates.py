"""Sketch-based estimates within their error bounds, and forecasts against recursions."""

import math

from pyspark.sql import functions as F

from stockframe.plans import estimates, forecasts
from tests.compare import assert_same, duckdb_rows

CURRENT_SHIPPED = """
WITH cur AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1)
SELECT * FROM cur WHERE status = 'shipped'
"""


def test_forecasts_match_recursions(spark, sf001):
    assert_same(forecasts.exp_smoothing_forecast(spark, sf001), sf001, forecasts.EXP_SMOOTHING_FORECAST_SQL)
    assert_same(forecasts.croston_forecast(spark, sf001), sf001, forecasts.CROSTON_FORECAST_SQL)


def test_distinct_skus_within_bounds(spark, sf001):
    from stockframe.plans import checks

    exact_sql = f"""SELECT {checks.channel_group()} AS channel_group, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
        count(DISTINCT sku) AS n FROM order_lines GROUP BY ALL"""
    _, rows = duckdb_rows(sf001, exact_sql)
    exact = {(g, m): n for g, m, n in rows}
    got = {(r.channel_group, r.month): r.approx_skus for r in estimates.approx_distinct_skus(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / max(n, 1) for k, n in exact.items()]
    assert all(got[k] == n for k, n in exact.items() if n < 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, f"WITH s AS ({CURRENT_SHIPPED}) SELECT channel, CAST(qty * unit_price - coalesce(discount, 0) AS DOUBLE) FROM s")
    from collections import defaultdict

    from stockframe.functions.channels import CHANNEL_GROUPS, UNICODE_WHITESPACE

    values = defaultdict(list)
    for channel, v in rows:
        norm = channel.strip(UNICODE_WHITESPACE).lower() if channel is not None else None
        values[norm if norm in CHANNEL_GROUPS else "unknown"].append(v)
    for r in estimates.approx_line_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r.channel_group])
        n = len(vs)
        assert r.n_lines == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in vs) + 1
            hi = sum(v <= est for v in vs)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n, (r.channel_group, q)


def test_heavy_skus_bounds(spark, sf001):
    _, rows = duckdb_rows(sf001, f"WITH s AS ({CURRENT_SHIPPED}) SELECT sku, sum(qty) FROM s WHERE sku IS NOT NULL GROUP BY sku")
    truth = {s: float(q) for s, q in rows}
    total = sum(truth.values())
    got = {r.sku: r.est_qty for r in estimates.approx_heavy_skus(spark, sf001).collect()}
    assert {s for s, q in truth.items() if q >= 0.01 * total} <= set(got)
    assert all(truth[s] >= 0.009 * total for s in got)
    assert all(abs(got[s] - truth[s]) <= 0.001 * total for s in got)


def test_sample_repeats_and_estimates(spark, sf001):
    a = estimates.sampled_revenue_estimate(spark, sf001)
    b = estimates.sampled_revenue_estimate(spark, sf001.rstrip("/") + "/")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    total_sampled = a.agg(F.sum("n_sampled")).first()[0]
    population = estimates._shipped_values(spark, sf001).where(
        F.col("sku").isNotNull() & (F.col("shipped_at").cast("date") <= F.lit("2025-10-28"))
    ).count()
    assert abs(total_sampled - 0.01 * population) <= 5 * math.sqrt(0.01 * population)
