"""Edge cases of the cleaning operators, channel policy, sort positions and plans."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from stockframe.sources.sql_files import bind_params, bind_value

MONTHS = [
    ("2024-02-29", dt.date(2024, 2, 1)),
    ("2024-03-31 23:59:59", dt.date(2024, 3, 1)),
    ("2024-03", dt.date(2024, 3, 1)),
    ("2024/03/15", dt.date(2024, 3, 1)),
    ("2024/3/5", dt.date(2024, 3, 1)),
    ("20240315", dt.date(2024, 3, 1)),
    (" 2024-03 ", dt.date(2024, 3, 1)),
    ("2024-03-01T00:30:00+09:00", dt.date(2024, 2, 1)),
    ("2024-03-31T23:30:00-01:00", dt.date(2024, 4, 1)),
    ("2024-03-01T00:30:00Z", dt.date(2024, 3, 1)),
    ("1969-12-31", dt.date(1969, 12, 1)),
    ("9999-12-31", dt.date(9999, 12, 1)),
    ("2023-02-29", None),
    ("2024-13", None),
    ("junk", None),
    ("Mar-2024", None),
    ("", None),
    ("12:30:00", None),
    (None, None),
]


CHANNELS = [
    ("online", True, True),
    (" Retail ", True, True),
    ("WHOLESALE\t", True, True),
    ("　online　", True, True),
    ("others", False, False),
    (" Others\n", False, False),
    ("other", True, False),
    ("marketplace", True, False),
    ("", True, False),
    ("ｏｎｌｉｎｅ", True, False),
    (None, True, False),
]


def test_bind_values():
    assert bind_value("2025-10-28") == dt.date(2025, 10, 28)
    for text in ["2025-1-28", "2025/10/28", "12", "", "ABCD-EF-GH", "2023-02-29"]:
        assert bind_value(text) == text
    assert [bind_value(v) for v in (3, 2.5, True, 0)] == [3.0, 2.5, 1.0, 0.0]
    assert bind_value(Decimal("1.5")) == "1.5"
    assert bind_value(dt.date(2025, 10, 28)) == dt.date(2025, 10, 28)
    assert bind_params({"a": None, "b": "x' OR '1'='1"}) == {"b": "x' OR '1'='1"}


def test_parameters_are_data(spark, tmp_path):
    from stockframe.sources.sql_files import run_sql_file

    path = tmp_path / "q.sql"
    path.write_text("﻿SELECT :v AS v, :d AS d;", encoding="utf-8")
    row = run_sql_file(spark, path, {"v": "x' OR '1'='1", "d": "2025-10-28", "unused": 1}).first()
    assert row.v == "x' OR '1'='1" and row.d == dt.date(2025, 10, 28)


def test_date_filter_reaches_the_scan(spark, sf001):
    from stockframe.plans.stock_reports import open_po_aging

    plan = open_po_aging(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def test_shapes_report_empty_tables(spark, tmp_path):
    from stockframe.plans.shapes import source_shapes
    from stockframe.sources.tables import SCHEMAS

    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r.dataset: (r.n_rows, r.n_cols) for r in source_shapes(spark, str(tmp_path)).collect()}
    assert rows == {
        "warehouses": (0, 7), "skus": (0, 11), "order_lines": (0, 12), "purchase_orders": (0, 13),
        "transfers": (0, 8), "stock_counts": (0, 7), "partner_reports": (0, 8),
    }


def test_sql_files_load_by_name(spark, tmp_path):
    from stockframe.sources.sql_files import load_sql_files

    (tmp_path / "a.sql").write_text("SELECT :d AS day")
    (tmp_path / "b.sql").write_text("SELECT id FROM range(3) WHERE id < :n")
    (tmp_path / "bad.sql").write_text("SELECT * FROM no_such_table")
    files = {"days": tmp_path / "a.sql", "ids": tmp_path / "b.sql"}
    frames = load_sql_files(spark, files, {"d": "2025-10-28", "n": 2})
    assert frames["days"].first()[0] == dt.date(2025, 10, 28)
    assert frames["ids"].count() == 2
    for broken in ("bad.sql", "missing.sql"):
        with pytest.raises(ValueError, match="stock"):
            load_sql_files(spark, files | {"stock": tmp_path / broken}, {"d": "2025-10-28", "n": 2})
