"""CSV exports, JDBC copies and the clustered fact layout."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.schemas import RAW_COLUMNS
from starloom.sources.layout import write_clustered

RAW = ", ".join(f"{c} string" for c in RAW_COLUMNS)
# made-up export lines: quotes, commas, a tab, a line break, accents, padding and null tokens
ODD_ROWS = [
    ("1001", "100A", ' 7" frame, oak ', "6", "12/3/2010 8:26", "2.55", "17.0", "United Kingdom"),
    ("1002", "\t200", "line one\nline two", "-1", "12/3/2010 9:00", "1", None, " EIRE "),
    ("1003", "300", "café crème ß", "2", "2010-12-01 04:59:00", "0.001", "NA", "España"),
    ("1003", "300", "café crème ß", "2", "2010-12-01 04:59:00", "0.001", "NA", "España"),
    ("C1004", "D", "", "1", "12/5/2010 5:00", "N/A", "9", "Germany"),
]


def _expected(rows):
    tokens = {"", "NA", "N/A", "NULL", "null", "nan", "NaN", "None", "n/a", "#N/A", "<NA>"}
    return [tuple(None if v is None or v in tokens else v for v in r) for r in rows]


def test_clustered_layout_has_disjoint_sorted_files(spark, tmp_path):
    import pyarrow.parquet as pq

    rows = [(i, f"{1000 + (i * 7919) % 500}", 20100101 + (i % 40)) for i in range(4000)]
    df = spark.createDataFrame(rows, "sales_key long, invoice_no string, date_key int").repartition(6)
    path = str(tmp_path / "fact")
    write_clustered(df, path, partitions=4)
    ranges = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(path, name)).to_pylist()
            keys = [(r["date_key"], r["invoice_no"]) for r in t]
            assert keys == sorted(keys)
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == 4000
    assert spark.read.parquet(path).filter(F.col("date_key") == 20100105).count() == 100


def test_defaults_fill_only_absent_columns(spark, tmp_path):
    from starloom.sources.tables import apply_defaults, init_warehouse, read_table

    df = spark.createDataFrame([(1, "A", "X")], "product_key long, stock_code string, description string")
    assert apply_defaults(df, "dim_product").first()["is_physical"] is True
    explicit = spark.createDataFrame([(1, "A", "X", None)], "product_key long, stock_code string, description string, is_physical boolean")
    assert apply_defaults(explicit, "dim_product").first()["is_physical"] is None
    adj = spark.createDataFrame([(1, "I", 2, 20101203, 9, -1, "Lost")],
                                "adj_key long, invoice_no string, product_key long, date_key int, time_key int, quantity int, adjustment_type string")
    row = apply_defaults(adj, "fact_inventory_adjustments").first()
    assert (float(row["unit_price"]), float(row["total_amount"])) == (0.0, 0.0)
    init_warehouse(spark, str(tmp_path / "wh"))
    assert read_table(spark, str(tmp_path / "wh"), "fact_sales").count() == 0
