"""Monitoring run and restart, and the replay-safe order feed upsert."""

import os
import tempfile

import pytest

from stockframe.plans import datasets, monitor, upsert
from tests.compare import canonical


def _report(df):
    return sorted(tuple(r) for r in df.collect())


def _rows(df):
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=repr)


def test_run_writes_datasets_and_reports_shapes(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    report = monitor.inventory_monitor_run(spark, sf0001, output_root=out)
    frames = datasets.build_datasets(spark, sf0001)
    expected = sorted(
        (name, datasets.DATASET_FILES[name], frames[name].count(), len(frames[name].columns))
        for name in datasets.DATASET_FILES
    )
    assert _report(report) == expected
    assert [r[3] for r in sorted(report.collect(), key=lambda r: r[1])] == [4, 4, 3, 3, 3, 5]
    for name in datasets.DATASET_FILES:
        record = monitor.completed_record(spark, out, name)
        written = spark.read.parquet(record["path"])
        assert _rows(written) == _rows(frames[name])


def test_resume_keeps_finished_and_replaces_partial(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    monitor.run_monitor(spark, sf0001, output_root=out, datasets=("sales", "revenue"))
    kept = monitor.completed_record(spark, out, "sales")["path"]
    # An interrupted write of the purchase dataset: a version folder without _SUCCESS.
    partial = os.path.join(out, "purchase", "v=000001")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000-broken.parquet"), "wb") as handle:
        handle.write(b"not parquet")
    report = monitor.inventory_monitor_resume(spark, sf0001, output_root=out)
    fresh = monitor.inventory_monitor_run(spark, sf0001, output_root=tempfile.mkdtemp(prefix="run-"))
    assert _report(report) == _report(fresh)
    assert monitor.completed_record(spark, out, "sales")["path"] == kept
    purchase = monitor.completed_record(spark, out, "purchase")["path"]
    assert purchase != partial.rstrip("/")
    # Running the restart again changes nothing.
    again = monitor.inventory_monitor_resume(spark, sf0001, output_root=out)
    assert _report(again) == _report(fresh)
    assert monitor.completed_record(spark, out, "purchase")["path"] == purchase


def test_dataset_of_another_day_is_rebuilt(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    monitor.run_monitor(spark, sf0001, today="2025-06-30", output_root=out, datasets=("sales",))
    report = monitor.run_monitor(spark, sf0001, today="2025-10-28", output_root=out, datasets=("sales",))
    record = monitor.completed_record(spark, out, "sales")
    assert record["today"] == "2025-10-28"
    assert report.collect()[0][2] == datasets.sales_monthly(spark, sf0001, "2025-10-28").count()


def test_failure_names_the_dataset(spark, sf0001, monkeypatch):
    def broken(spark_, name, today):
        raise ValueError("boom")

    monkeypatch.setattr(monitor, "run_dataset", broken)
    with pytest.raises(monitor.DatasetFailed) as caught:
        monitor.run_monitor(spark, sf0001, output_root=tempfile.mkdtemp(prefix="run-"))
    assert caught.value.dataset == "sales"


def test_upsert_writes_only_new_months(spark, sf0001):
    table = tempfile.mkdtemp(prefix="run-")
    upsert.order_lines_upsert(spark, sf0001, table)
    months = upsert.merged_months(spark, table)

    def files(month):
        return sorted(os.listdir(os.path.join(table, f"arrival_month={month}")))

    before = {month: files(month) for month in months}
    upsert.order_lines_upsert(spark, sf0001, table)
    assert [month for month in months if files(month) != before[month]] == months[-1:]


def test_run_report_matches_duckdb(spark, sf001):
    from tests.compare import assert_same

    out = tempfile.mkdtemp(prefix="run-")
    assert_same(monitor.inventory_monitor_run(spark, sf001, output_root=out), sf001, monitor.MONITOR_SHAPES_SQL)
    assert_same(upsert.order_lines_upsert(spark, sf001), sf001, upsert.ORDER_LINES_UPSERT_SQL)


def test_load_datasets_names_a_failing_dataset(spark, sf0001, monkeypatch):
    original = datasets.run_dataset

    def broken(spark_, name, today):
        if name == "transfer":
            raise ValueError("made-up failure for the test")
        return original(spark_, name, today)

    monkeypatch.setattr(datasets, "run_dataset", broken)
    with pytest.raises(datasets.DatasetFailed) as caught:
        datasets.load_datasets(spark, sf0001)
    assert caught.value.dataset == "transfer"


def test_run_on_empty_tables_reports_zero_rows(spark, tmp_path):
    from stockframe.sources.tables import SCHEMAS

    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = monitor.run_monitor(spark, str(tmp_path), output_root=str(tmp_path / "out"))
    assert sorted((r.dataset, r.n_rows, r.n_cols) for r in report.collect()) == sorted(
        [("sales", 0, 4), ("revenue", 0, 4), ("purchase", 0, 3), ("purchase_plan", 0, 3), ("invent_eom", 0, 3), ("transfer", 0, 5)]
    )


def test_upsert_merges_a_later_delivery_of_the_same_day(spark, tmp_path):
    """Made-up feed: one day grows by a line and a correction after it was merged."""
    from pyspark.sql import functions as F

    from stockframe.sources.tables import SCHEMAS

    schema = spark.createDataFrame([], SCHEMAS["order_lines"]).schema

    def feed(*lines):
        rows = spark.createDataFrame(lines, "line_id long, qty int, at string")
        typed = [F.col(f.name) if f.name in ("line_id", "qty") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        typed = [F.col("at").cast("timestamp_ntz").alias("ingested_at") if f.name == "ingested_at" else c for f, c in zip(schema, typed)]
        return upsert.by_arrival(rows.select(*typed))

    table = str(tmp_path / "state")
    morning = [(1, 5, "2025-01-02 08:00:00")]
    upsert.merge_months(feed(*morning), table)
    both = feed(*morning, (1, 7, "2025-01-02 18:00:00"), (2, 3, "2025-01-02 18:00:00"))
    for _ in range(2):
        upsert.merge_months(both, table)
        assert {(r.line_id, r.qty) for r in upsert.current_table(spark, table).collect()} == {(1, 7), (2, 3)}
