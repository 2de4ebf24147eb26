"""The monitoring run: six monthly datasets for one as-of date, written as tables.

A run binds one ``today`` for all six statements, writes each dataset as a
Parquet table below ``output_root/<dataset>/`` and returns the size report
(dataset, source_file, n_rows, n_cols). Datasets are written in order and
the first failure stops the run with the dataset's name.

Runs are restartable. Each dataset is written as a new version folder that
becomes visible only after its ``_SUCCESS`` marker, and a completion record
(``_COMPLETED``: the as-of date, row count and version folder) is written
after it. A restart keeps datasets completed for the same date, rebuilds
those completed for another date, and ignores partial folders left by an
interrupted write, so no dataset is missing, partial or doubled.

The current-state order lines and purchase order lines are computed once per
run and written to a folder of that run, so that the sales, revenue and stock
statements do not each re-deduplicate the feeds; the folder goes when the run ends.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from stockframe import DEFAULT_TODAY
from stockframe.plans.datasets import (
    DATASET_FILES,
    DatasetFailed,
    as_date,
    materialize_current,
    register_sources,
    run_dataset,
)
from stockframe.session import scratch_path
from stockframe.sources import storage

REPORT_SCHEMA = "dataset STRING, source_file STRING, n_rows BIGINT, n_cols INT"


def _record_path(output_root: str, name: str) -> str:
    return f"{output_root}/{name}/_COMPLETED"


def completed_record(spark: SparkSession, output_root: str, name: str) -> dict | None:
    """The completion record of a dataset, or None when it never completed."""
    text = storage.read_text(spark, _record_path(output_root, name))
    if not text:
        return None
    record = json.loads(text)
    return record if storage.is_complete(spark, record["path"]) else None


def run_monitor(
    spark: SparkSession,
    root: str,
    today=DEFAULT_TODAY,
    output_root: str | None = None,
    datasets=tuple(DATASET_FILES),
) -> DataFrame:
    """Build and write the monitoring datasets; return their size report.

    Datasets already completed for the same ``today`` below ``output_root``
    are kept and reported from their completion record. ``datasets`` limits
    the run to some of the six (in run order).
    """
    day = as_date(today).isoformat()
    output_root = (output_root or scratch_path(spark, "inventory_monitor")).rstrip("/")
    snapshot = scratch_path(spark, "current")
    try:
        register_sources(spark, root, materialize_current(spark, root, snapshot))
        return _build_datasets(spark, output_root, day, datasets)
    finally:
        register_sources(spark, root)  # the views read the feeds again
        storage.delete(spark, snapshot)


def _build_datasets(spark: SparkSession, output_root: str, day: str, datasets) -> DataFrame:
    rows = []
    for name in [n for n in DATASET_FILES if n in datasets]:
        record = completed_record(spark, output_root, name)
        if record is None or record["today"] != day:
            try:
                record = _write_dataset(spark, output_root, name, day)
            except Exception as error:
                raise DatasetFailed(name, error) from error
        else:
            # Later statements read completed datasets as views too.
            spark.read.parquet(record["path"]).createOrReplaceTempView(name)
        rows.append((name, DATASET_FILES[name], record["n_rows"], record["n_cols"]))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _write_dataset(spark: SparkSession, output_root: str, name: str, day: str) -> dict:
    df = run_dataset(spark, name, day)
    path = storage.write_version(df, f"{output_root}/{name}")
    written = spark.read.schema(df.schema).parquet(path)
    # Counting a committed Parquet table reads row-group metadata only.
    record = {
        "today": day,
        "n_rows": written.count(),
        "n_cols": len(df.columns),
        "path": path,
        "source_file": DATASET_FILES[name],
    }
    storage.write_text(spark, _record_path(output_root, name), json.dumps(record))
    written.createOrReplaceTempView(name)
    return record


def inventory_monitor_run(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, output_root: str | None = None
) -> DataFrame:
    """The whole monitoring run for one as-of date (see module doc)."""
    return run_monitor(spark, root, today, output_root)


def inventory_monitor_resume(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, output_root: str | None = None
) -> DataFrame:
    """Restart a monitoring run in ``output_root``, keeping finished datasets.

    The same call as a fresh run: completion records decide what is kept, so
    running it again after it finished changes nothing.
    """
    return run_monitor(spark, root, today, output_root)


# DuckDB statement computing the same size report from the raw tables, used
# by the tests as an independent check.
def _shapes_sql() -> str:
    from stockframe.plans import checks as _c

    parts = [
        f"SELECT '{name}' AS dataset, '{file}' AS source_file, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST({n} AS INTEGER) AS n_cols FROM {name}"
        for (name, file), n in zip(DATASET_FILES.items(), (4, 4, 3, 3, 3, 5))
    ]
    return f"WITH {_c.all_datasets_ctes()}\n" + "\nUNION ALL\n".join(parts)


MONITOR_SHAPES_SQL = _shapes_sql()
