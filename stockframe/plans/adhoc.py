"""Ad-hoc parameterised statements over the registered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe import DEFAULT_TODAY
from stockframe.plans.datasets import SQL_DIR, register_sources
from stockframe.sources.sql_files import run_sql_file

DEFAULT_PARAMS = {"status": "shipped", "since": "2025-01-01", "min_qty": 10, "unused": None}


def parameterized_query(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, params: dict | None = None
) -> DataFrame:
    """Run ``shipped_units_between.sql`` with parameters typed from Python values.

    ``today`` and ``since`` bind as DATE, ``min_qty`` as DOUBLE, ``status``
    as STRING; a None value is left unbound.
    """
    register_sources(spark, root)
    bound = {**DEFAULT_PARAMS, "today": today, **(params or {})}
    return run_sql_file(spark, SQL_DIR / "shipped_units_between.sql", bound)


# DuckDB statement computing the same result for the default parameters,
# used by the tests as an independent check.
PARAMETERIZED_QUERY_SQL = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
)
SELECT sku, channel, CAST(sum(qty) AS DOUBLE) AS qty, count(*) AS n_lines
FROM cur
WHERE status = 'shipped' AND sku IS NOT NULL
  AND CAST(shipped_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-10-28'
GROUP BY sku, channel
HAVING sum(qty) >= 10
"""
