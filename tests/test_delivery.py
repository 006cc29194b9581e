"""Deliveries with broken lines, loaded into a filled warehouse; and date layouts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.cleaning import date_parts, invoice_ts_from_parts
from starloom.plans import delivery
from starloom.plans.warehouse import full_load, read_warehouse
from starloom.rules import DATE_LAYOUTS, DELIVERY_DATE_LAYOUTS
from starloom.sources.tables import NextVersion, read_table
from test_backfill import COLS, LINES

FILE = "retail_2024_01_shop001.csv"

# made-up lines of a delivery, with the rules that each breaks
DELIVERED = [
    ((11, FILE, "21", "A", "mug", "3", "2024-01-02T09:30", "1.50", "17", "UK"), []),
    ((12, FILE, "21", "A", "mug", "3", "2024-01-02T09:30", "1.50", "17", "UK"), []),  # exported twice
    ((13, FILE, "22", "E", " jug ", "1", "13/1/2024", "2.00", "30.0", "Malta"), []),
    ((14, FILE, "23", "POST", "post", "1", "1/3/2024 7:05:59", "4", None, "UK"), []),
    ((15, FILE, "24", "A", "found", "9", "2024-01-03", "0", None, "UK"), []),
    ((16, FILE, "25", "A", "mug", "1", "soon", "1.50", "17x", "UK"), ["bad_customer", "bad_date"]),
    ((17, FILE, "26", "A", "mug", "1.5", "1/3/2024", "1.50", "17", "UK"), ["bad_quantity"]),
    ((18, FILE, None, "A", "mug", "1", "2/30/2024", "1.50", "17", "UK"), ["bad_date", "missing_invoice_no"]),
    ((19, FILE, "27", "F", "x" * 256, "1", "1/3/2024", "1.50", "17", "UK"), ["description_too_long"]),
    ((20, FILE, "28", "F", "pot", "2000000000", "1/3/2024", "5.00", "17", "UK"), ["total_out_of_range"]),
    ((21, FILE, "29", "D", "disc", "1", "1/3/2024", None, "17", "UK"), ["fee_or_writeoff_without_price"]),
    ((22, FILE, "30", "F", "pot", "1", "1/3/2024", "100000000", "17", "UK"), ["price_out_of_range"]),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    path = str(tmp_path / "wh")
    full_load(spark, spark.createDataFrame(LINES, COLS), path)
    return path


def _rows(spark, warehouse):
    return {name: sorted(map(tuple, table.collect()), key=str) for name, table in read_warehouse(spark, warehouse).items()}


def _lines(spark):
    return spark.createDataFrame([line for line, _ in DELIVERED], COLS)


def test_delivery_joins_the_stored_warehouse(spark, warehouse):
    before = _rows(spark, warehouse)
    report = delivery.load_delivery(spark, _lines(spark), warehouse).first().asDict()
    assert report == {
        "lines_read": 12, "lines_quarantined": 7, "new_customers": 1, "new_products": 1, "new_countries": 1, "new_dates": 12,
        "sales_added": 3, "fees_added": 1, "adjustments_added": 1, "sales_total": len(before["fact_sales"]) + 3,
    }
    after = _rows(spark, warehouse)
    assert all(set(before[name]) <= set(after[name]) for name in before)
    first = max(r[0] for r in before["fact_sales"]) + 1
    new = sorted(set(after["fact_sales"]) - set(before["fact_sales"]))
    customers = {r[1]: r[0] for r in after["dim_customer"]}
    assert [(r[0], r[1], r[2], r[4], r[5]) for r in new] == [
        (first, "21", customers["17"], 20240102, 9), (first + 1, "21", customers["17"], 20240102, 9),
        (first + 2, "22", customers["30"], 20240113, 0),
    ]
    aside = read_table(spark, warehouse, delivery.QUARANTINED_LINES).orderBy("src_order").collect()
    assert [(tuple(r)[:10], r["reasons"]) for r in aside] == [(line, reasons) for line, reasons in DELIVERED if reasons]


def test_files_count_once(spark, warehouse):
    delivery.load_delivery(spark, _lines(spark), warehouse)
    loaded = _rows(spark, warehouse)
    other = spark.createDataFrame([(31, "retail_2024_01_shop002.csv", "31", "A", "mug", "1", "1/4/2024", "1.50", "17", "UK")], COLS)
    again = delivery.load_delivery(spark, _lines(spark), warehouse).first()
    assert (again["lines_read"], again["sales_added"], again["new_dates"]) == (0, 0, 0)
    assert _rows(spark, warehouse) == loaded
    more = delivery.load_delivery(spark, _lines(spark).union(other), warehouse).first()
    assert (more["lines_read"], more["sales_added"]) == (1, 1)


@pytest.mark.parametrize("writes", [1, 5, 7, 9])
def test_a_stop_after_any_write_loses_and_doubles_nothing(spark, warehouse, monkeypatch, writes):
    before, write, done = _rows(spark, warehouse), NextVersion.write, []

    def stopping(self, *args):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(write(self, *args))

    monkeypatch.setattr(NextVersion, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        delivery.load_delivery(spark, _lines(spark), warehouse)
    assert _rows(spark, warehouse) == before
    monkeypatch.undo()
    report = delivery.load_delivery(spark, _lines(spark), warehouse).first()
    assert (report["lines_read"], report["sales_added"]) == (12, 3)
    assert len(_rows(spark, warehouse)["fact_sales"]) == len(before["fact_sales"]) + 3


@pytest.mark.parametrize("layouts, text, expected", [
    (DATE_LAYOUTS, "2/3/2024 4:05", datetime(2024, 2, 3, 4, 5)),
    (DATE_LAYOUTS, "13/3/2024 4:05", datetime(2024, 3, 13, 4, 5)),
    (DATE_LAYOUTS, "13/3/2024 4:05:06", None),
    (DATE_LAYOUTS, "2/3/2024", None),
    (DELIVERY_DATE_LAYOUTS, "2/3/2024", datetime(2024, 2, 3)),
    (DELIVERY_DATE_LAYOUTS, "13/3/2024T4:05:06", datetime(2024, 3, 13, 4, 5, 6)),
    (DELIVERY_DATE_LAYOUTS, "2024-03-13T14:05", datetime(2024, 3, 13, 14, 5)),
    (DELIVERY_DATE_LAYOUTS, "2024-3-13", None),
    (DELIVERY_DATE_LAYOUTS, "2024-02-30", None),
    (DELIVERY_DATE_LAYOUTS, "2/3/2024 25:00", None),
    (DELIVERY_DATE_LAYOUTS, "99999999999999", None),
    (DELIVERY_DATE_LAYOUTS, None, None),
    (["dd.MM.yyyy"], "03.02.2024", datetime(2024, 2, 3)),
    (["dd.MM.yyyy"], "03-02-2024", None),
])
def test_date_layouts(spark, layouts, text, expected):
    row = spark.createDataFrame([(text,)], "t string").withColumn("p", date_parts(F.col("t")))
    assert row.select(invoice_ts_from_parts(F.col("t"), F.col("p"), layouts)).first()[0] == expected


def test_replaced_delivery_leaves_no_trace(spark, warehouse, tmp_path):
    corrected = _lines(spark).filter("src_order not in (12, 13, 17)")
    other = str(tmp_path / "other")
    full_load(spark, spark.createDataFrame(LINES, COLS), other)
    delivery.load_delivery(spark, corrected, other)
    delivery.load_delivery(spark, _lines(spark), warehouse)
    for _ in range(2):
        delivery.replace_delivery(spark, corrected, warehouse)
        assert _rows(spark, warehouse) == _rows(spark, other)
    aside = [read_table(spark, path, delivery.QUARANTINED_LINES).orderBy("src_order").collect() for path in (warehouse, other)]
    assert aside[0] == aside[1]


def test_only_the_latest_delivery_is_replaced(spark, warehouse):
    with pytest.raises(ValueError):
        delivery.replace_delivery(spark, _lines(spark), warehouse)
    delivery.load_delivery(spark, _lines(spark), warehouse)
    later = _lines(spark).withColumn("src_file", F.lit("retail_2024_02_shop001.csv"))
    delivery.load_delivery(spark, later, warehouse)
    before = _rows(spark, warehouse)
    with pytest.raises(delivery.LaterLoadError):
        delivery.replace_delivery(spark, _lines(spark), warehouse)
    assert _rows(spark, warehouse) == before
