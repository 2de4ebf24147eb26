"""Run SQL statements stored in files, with typed named parameters.

A query file holds one Spark SQL statement that refers to parameters as
``:name``. Parameters are typed from their Python values, the way a
notebook user passes them: real ISO dates bind as DATE, numbers as DOUBLE,
anything else as STRING. Parameters are bound, never pasted into the text,
so a value is always data and never SQL.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def bind_value(value: Any) -> Any:
    """Python value to bind for a parameter, or None to leave it unbound.

    - None: unbound (a query that uses it then fails at analysis instead of
      silently comparing with NULL).
    - A literal Column: bound as given, so callers can pick any type.
    - date / datetime: bound as DATE / TIMESTAMP.
    - bool, int, float: bound as DOUBLE (True is 1.0).
    - 'YYYY-MM-DD' text that is a real calendar date: DATE.
    - Anything else (other text, Decimal, lists): its text as STRING.
    """
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return value
    if isinstance(value, (bool, int, float)):
        return float(value)
    if isinstance(value, str) and _ISO_DATE.fullmatch(value):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return value
    if isinstance(value, Decimal):
        return str(value)
    return str(value)


def bind_params(params: dict[str, Any] | None) -> dict[str, Any]:
    """Typed parameters for ``spark.sql(args=...)``; None values are dropped."""
    bound = {}
    for name, value in (params or {}).items():
        typed = bind_value(value)
        if typed is not None:
            bound[name] = typed
    return bound


def run_sql_file(
    spark: SparkSession, path: str | Path, params: dict[str, Any] | None = None
) -> DataFrame:
    """Run the single SQL statement in ``path`` and return its lazy result.

    The file is read as UTF-8 (a byte-order mark is ignored). Catalyst parses
    and analyses the statement here; the work runs when an action asks for
    rows, on the executors.
    """
    text = Path(path).read_text(encoding="utf-8-sig")
    args = bind_params(params)
    return spark.sql(text, args=args) if args else spark.sql(text)


def load_sql_files(
    spark: SparkSession, files: Mapping[str, str | Path], params: dict[str, Any] | None = None
) -> dict[str, DataFrame]:
    """Run one SQL file per dataset name with shared parameters.

    Returns the lazy results by name. A file that cannot be read or analysed
    raises a ``ValueError`` that names its dataset.
    """
    frames = {}
    for name, path in files.items():
        try:
            frames[name] = run_sql_file(spark, path, params)
        except (OSError, UnicodeDecodeError, PySparkException) as error:
            raise ValueError(f"dataset {name!r} ({path}): {error}") from error
    return frames


def sql_file_query(
    spark: SparkSession,
    root: str,
    path: str | Path | None = None,
    params: dict[str, Any] | None = None,
) -> DataFrame:
    """Register the tables below ``root`` and run one SQL file over them.

    Registered views: the raw tables, ``order_lines_current``,
    ``purchase_orders_current`` and ``sale_lines`` (for the ``today``
    parameter). Without ``path`` it runs the monthly sales statement of the
    monitoring run for the default as-of date.
    """
    from stockframe import DEFAULT_TODAY
    from stockframe.plans.datasets import DATASET_FILES, SQL_DIR, register_sources, run_dataset

    register_sources(spark, root)
    if path is None:
        path = SQL_DIR / DATASET_FILES["sales"]
        params = {"today": DEFAULT_TODAY} if params is None else params
    # The shared sale-lines view is defined for one date: the statement's own.
    run_dataset(spark, "sale_lines", (params or {}).get("today") or DEFAULT_TODAY)
    return run_sql_file(spark, path, params)
