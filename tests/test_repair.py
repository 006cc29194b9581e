"""Repair of members stored twice, and the table for dashboards."""

from decimal import Decimal

import pytest

from starloom.plans.dashboard import publish_dashboard_dataset
from starloom.plans.repair import repair_duplicate_members
from starloom.schemas import TABLES
from starloom.sources.tables import NextVersion, read_table, write_table

CUSTOMERS = [(1, "17", None), (2, "17", "UK"), (3, " 17", "UK"), (5, "17", "Italy"), (6, None, "UK"), (7, None, "UK")]
PRODUCTS = [(1, "A", "MUG", True), (2, "a", "TRAY", None), (4, "A", None, True)]


def _sale(key, customer, product, day=20240105, hour=9, country=1):
    return (key, f"I{key}", customer, product, day, hour, country, 2, Decimal("1.50"), Decimal("3.00"), False)


@pytest.fixture
def warehouse(spark, tmp_path):
    path = str(tmp_path / "wh")
    sales = [_sale(1, 2, 4), _sale(2, 5, 1, hour=12), _sale(3, 5, 2, day=20240106), _sale(4, 3, 2, hour=3, country=9), _sale(5, 99, 4)]
    with NextVersion(spark, path) as version:
        for name, rows in (("dim_customer", CUSTOMERS), ("dim_product", PRODUCTS), ("fact_sales", sales), ("dim_country", [(1, "Malta")])):
            version.write(spark.createDataFrame(rows, TABLES[name].schema), name)
        version.write(spark.sql("SELECT 20240105 date_key, DATE'2024-01-05' date, 5 day, 1 month, 1 quarter, 2024 year, 5 day_of_week, false is_weekend"), "dim_date")
    return path


def _rows(spark, warehouse, name):
    return sorted(map(tuple, read_table(spark, warehouse, name).collect()), key=str)


def test_sales_move_to_the_kept_key(spark, warehouse):
    before = _rows(spark, warehouse, "fact_sales")
    report = repair_duplicate_members(spark, warehouse)
    expected = [("dim_customer", 2, 1, "17", 1), ("dim_customer", 5, 1, "17", 2), ("dim_product", 4, 1, "A", 2)]
    assert sorted(map(tuple, report.collect())) == expected
    assert _rows(spark, warehouse, "dim_customer") == sorted((r for r in CUSTOMERS if r[0] not in (2, 5)), key=str)
    assert _rows(spark, warehouse, "dim_product") == sorted(PRODUCTS[:2], key=str)
    kept = {2: 1, 5: 1}
    moved = [(*r[:2], kept.get(r[2], r[2]), {4: 1}.get(r[3], r[3]), *r[4:]) for r in before]
    assert _rows(spark, warehouse, "fact_sales") == moved
    assert repair_duplicate_members(spark, warehouse).count() == 0
    assert _rows(spark, warehouse, "fact_sales") == moved
    assert sorted(map(tuple, report.collect())) == expected  # the report outlives later versions


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_stopped_repair_changes_nothing(spark, warehouse, monkeypatch, writes):
    before, write, done = _rows(spark, warehouse, "dim_customer"), NextVersion.write, []

    def stopping(self, *args):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(write(self, *args))

    monkeypatch.setattr(NextVersion, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        repair_duplicate_members(spark, warehouse)
    monkeypatch.undo()
    assert _rows(spark, warehouse, "dim_customer") == before
    assert repair_duplicate_members(spark, warehouse).count() == 3


def test_dashboard_dataset(spark, warehouse):
    first = publish_dashboard_dataset(spark, warehouse)
    rows = {r["sales_key"]: r for r in first.collect()}
    assert len(rows) == first.count() == 5
    assert tuple(rows[1])[3:12] == (2024, 1, 5, "Sáng", "17", "UK", "A", None, "Malta")
    assert (rows[3]["date"], rows[3]["year"], rows[3]["description"]) == (None, None, "TRAY")
    assert (rows[4]["time_of_day"], rows[4]["country_name"], rows[4]["customer_id"]) == ("Tối/Đêm", None, " 17")
    assert (rows[5]["customer_id"], rows[5]["customer_country"], rows[5]["stock_code"]) == (None, None, "A")
    write_table(read_table(spark, warehouse, "fact_sales").limit(1), warehouse, "fact_sales")
    assert publish_dashboard_dataset(spark, warehouse).count() == 1
    assert first.count() == 5  # a query that began earlier
