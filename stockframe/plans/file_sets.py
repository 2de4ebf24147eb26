"""Load a caller's own set of named SQL files and report what each one returned."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.operators.shapes import dataset_shapes
from stockframe.operators.tables import write_table
from stockframe.plans.datasets import SQL_DIR, DatasetFailed
from stockframe.sources.sql_files import run_sql_file
from stockframe.sources.tables import register_tables

#: Raw quantities of three feeds: what customers ordered, what was bought, what was moved.
QUANTITY_FILES = {
    "demand": SQL_DIR / "quantities" / "1.demand.sql",
    "supply": SQL_DIR / "quantities" / "2,supply.sql",
    "moves": SQL_DIR / "quantities" / "3.moves.sql",
}


def load_file_set(
    spark: SparkSession,
    files: Mapping[str, str | Path],
    params: Mapping[str, Any] | None = None,
    output: str | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run every SQL file of ``files`` and return (results by name, size report).

    ``params`` are shared by all files; a file need not use them all. Without a
    ``today`` among them, the current date is bound as ``:today``. Each result is
    written as a table (below ``output``, in a folder of its name, or in a fresh
    folder under ``spark.checkpoint.dir``) before the next file runs. So the first file that
    cannot be read, analysed or run to its end stops the set with a
    ``DatasetFailed`` that names its dataset, and later readers never run a
    statement again. The report has dataset, source_file, n_rows and n_cols.
    """
    if not files:
        raise ValueError("no SQL files given")
    given = {name: value for name, value in (params or {}).items() if value is not None}
    bound = {"today": dt.date.today()} | given
    frames = {}
    for name, path in files.items():
        try:
            result = run_sql_file(spark, path, bound)
            frames[name] = write_table(result, f"{output.rstrip('/')}/{name}" if output else None, "dataset")
        except (OSError, UnicodeDecodeError, PySparkException) as error:
            raise DatasetFailed(name, error) from error
    return frames, dataset_shapes({name: (Path(files[name]).name, df) for name, df in frames.items()})


def feed_quantities(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, files: Mapping[str, str | Path] = QUANTITY_FILES
) -> DataFrame:
    """Units per SKU as each feed states them, one row per dataset and SKU.

    Copies and earlier versions count too, which makes this a quick check of
    what has been delivered at all. ``files`` may name any statements that
    return ``sku`` and ``qty``.
    """
    register_tables(spark, root, ["order_lines", "purchase_orders", "transfers"])
    frames, _ = load_file_set(spark, files, {"today": today})
    named = [df.select(F.lit(name).alias("dataset"), "sku", "qty") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, named)


# DuckDB statement computing the same result, used by the tests as a check.
FEED_QUANTITIES_SQL = """
SELECT 'demand' AS dataset, sku, CAST(sum(qty) AS BIGINT) AS qty FROM order_lines
WHERE CAST(ordered_at AS DATE) <= DATE '2025-10-28' GROUP BY sku
UNION ALL
SELECT 'supply', sku, CAST(sum(qty_ordered) AS BIGINT) FROM purchase_orders
WHERE ordered_on <= DATE '2025-10-28' GROUP BY sku
UNION ALL
SELECT 'moves', sku, CAST(sum(qty) AS BIGINT) FROM transfers
WHERE CAST(shipped_at AS DATE) <= DATE '2025-10-28' GROUP BY sku
"""
