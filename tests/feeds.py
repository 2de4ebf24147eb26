"""Small made-up feeds written as the raw tables, for tests with hand-checked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockframe.sources.tables import SCHEMAS, table_path


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order_line(line_id, sku, qty, shipped, warehouse=101, channel="online", status="shipped", ordered=None, ingested=None):
    shipped = at(shipped) if shipped else None
    ordered = at(ordered) if ordered else shipped
    price = Decimal("10.00")
    return (line_id, line_id, sku, channel, warehouse, ordered, shipped, qty, price, None, status, ingested or ordered)


def purchase_line(line_id, sku, qty, ordered, received=None, due=None, warehouse=101, cost="5.00", status=None):
    status = status or ("received" if received else "open")
    dates = [day(d) if d else None for d in (ordered, due, received)]
    got = qty if received else None
    return (line_id, line_id, sku, "S1", warehouse, *dates, qty, got, Decimal(cost), status, at(received or ordered))


def write_feeds(spark, root, **tables) -> str:
    """Write the given rows as tables below ``root``; tables not given are empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.mode("overwrite").parquet(table_path(str(root), name))
    return str(root)
