"""Monthly sales and revenue under a channel policy, and key-sorted views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe import DEFAULT_TODAY
from stockframe.operators.channels import allow_channels, apply_channel_policy, exclude_channels
from stockframe.operators.ordering import key_sort
from stockframe.plans import checks as _c
from stockframe.plans.datasets import revenue_monthly, sales_monthly

# Lists of the policy-override report: marketplace sales join online ones,
# and both spellings of the catch-all channel stay out.
OVERRIDE_ALLOW = ("online", "marketplace")
OVERRIDE_EXCLUDE = ("others", "other")


def sales_excluding_channels(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Monthly sales without the excluded channels (unknown and NULL kept)."""
    return exclude_channels(sales_monthly(spark, root, today))


def sales_allowed_channels(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Monthly sales of the allowed channels only."""
    return allow_channels(sales_monthly(spark, root, today))


def sales_channel_override(
    spark: SparkSession,
    root: str,
    today=DEFAULT_TODAY,
    allow=OVERRIDE_ALLOW,
    exclude=OVERRIDE_EXCLUDE,
) -> DataFrame:
    """Monthly sales under caller-given allow and exclude lists."""
    return apply_channel_policy(sales_monthly(spark, root, today), allow, exclude)


def revenue_key_sorted(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Monthly revenue sorted by sku, channel, month with 0-based ``pos``."""
    return key_sort(revenue_monthly(spark, root, today), position="pos")


def sales_allowed_sorted(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Allowed-channel monthly sales sorted by sku, channel, month with ``pos``."""
    return key_sort(sales_allowed_channels(spark, root, today), position="pos")


# DuckDB statements computing the same results from the raw tables, used by
# the tests as an independent check.
_NORM = _c.norm_channel("channel")
SALES_EXCLUDING_CHANNELS_SQL = (
    f"WITH {_c.sales_cte()} SELECT * FROM sales WHERE coalesce({_NORM} <> 'others', true)"
)
SALES_ALLOWED_CHANNELS_SQL = (
    f"WITH {_c.sales_cte()} SELECT * FROM sales "
    f"WHERE coalesce({_NORM} IN ('online', 'retail', 'wholesale'), false)"
)
SALES_CHANNEL_OVERRIDE_SQL = (
    f"WITH {_c.sales_cte()} SELECT * FROM sales "
    f"WHERE coalesce({_NORM} IN ('online', 'marketplace') AND {_NORM} NOT IN ('others', 'other'), false)"
)
REVENUE_KEY_SORTED_SQL = f"""WITH {_c.sales_cte()}, {_c.revenue_cte()}
SELECT *, CAST(row_number() OVER (
  ORDER BY sku COLLATE "binary" ASC NULLS LAST, channel COLLATE "binary" ASC NULLS LAST, month ASC NULLS LAST
) - 1 AS BIGINT) AS pos
FROM revenue"""
SALES_ALLOWED_SORTED_SQL = f"""WITH {_c.sales_cte()}
SELECT *, CAST(row_number() OVER (
  ORDER BY sku COLLATE "binary" ASC NULLS LAST, channel COLLATE "binary" ASC NULLS LAST, month ASC NULLS LAST
) - 1 AS BIGINT) AS pos
FROM sales
WHERE coalesce({_NORM} IN ('online', 'retail', 'wholesale'), false)"""
