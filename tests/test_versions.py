"""Versions of a warehouse: what readers see while loads run, stop or collide."""

import os

import pytest

from starloom.sources.tables import ConcurrentLoadError, NextVersion, init_warehouse, read_table, write_table


def _countries(spark, *names):
    return spark.createDataFrame(list(enumerate(names, 1)), "country_key long, country_name string")


def _names(table):
    return sorted(r["country_name"] for r in table.collect())


def _folders(warehouse):
    return {(d, f) for d in os.listdir(warehouse) if d != "_versions" for f in os.listdir(os.path.join(warehouse, d))}


def test_readers_keep_their_version(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    write_table(_countries(spark, "UK"), warehouse, "dim_country")
    before = read_table(spark, warehouse, "dim_country")
    write_table(_countries(spark, "Italy", "Spain"), warehouse, "dim_country")
    write_table(_countries(spark, "Malta"), warehouse, "dim_country", mode="append")
    assert _names(before) == ["UK"]
    assert _names(read_table(spark, warehouse, "dim_country")) == ["Italy", "Malta", "Spain"]


def test_a_failed_load_leaves_nothing_behind(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    init_warehouse(spark, warehouse)
    files = _folders(warehouse)
    with pytest.raises(ZeroDivisionError), NextVersion(spark, warehouse) as version:
        version.write(_countries(spark, "UK"), "dim_country")
        version.write(spark.createDataFrame([(1, "17", "UK")], "customer_key long, customer_id string, country_name string"), "dim_customer")
        assert _names(read_table(spark, warehouse, "dim_country")) == []  # not shown yet
        1 / 0
    assert _folders(warehouse) == files
    assert _names(read_table(spark, warehouse, "dim_country")) == []


def test_the_slower_of_two_loads_fails(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    with pytest.raises(ConcurrentLoadError), NextVersion(spark, warehouse) as slow:
        slow.write(_countries(spark, "UK"), "dim_country")
        write_table(_countries(spark, "Italy"), warehouse, "dim_country")
    assert _names(read_table(spark, warehouse, "dim_country")) == ["Italy"]
    assert len(_folders(warehouse)) == 1


def test_missing_tables(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    with pytest.raises(FileNotFoundError):
        read_table(spark, warehouse, "dim_country")
    assert read_table(spark, warehouse, "dim_country", missing_ok=True).columns == ["country_key", "country_name"]
