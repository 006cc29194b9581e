"""Physical layout of fact tables for fast lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOOM_OPTION = "parquet.bloom.filter.enabled#{}"


def write_clustered(df: DataFrame, path: str, range_col: str = "date_key",
                    sort_cols=("date_key", "invoice_no"), bloom_cols=("invoice_no",),
                    partitions: int | None = None) -> None:
    """Write ``df`` so each file covers a disjoint ``range_col`` range, sorted inside by ``sort_cols``.

    Range partitioning gives every task one contiguous key range (a key never spans two
    tasks), each task writes one file, and Parquet min/max statistics then let a filter on
    the range column skip whole files and row groups.  Bloom filters on ``bloom_cols`` let
    an equality lookup (an invoice number) skip files whose range statistics cannot.
    """
    spread = df.repartitionByRange(partitions, range_col) if partitions else df.repartitionByRange(range_col)
    writer = spread.sortWithinPartitions(*sort_cols).write.mode("overwrite")
    for col in bloom_cols:
        writer = writer.option(BLOOM_OPTION.format(col), "true")
    writer.parquet(path)


def read_clustered(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
