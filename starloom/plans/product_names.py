"""Product names that follow each monthly delivery without reading earlier ones again.

A product is called what most of its lines call it.  The warehouse keeps the votes so far, one
row for each product and description, so a delivery adds its own lines to them.  Votes, changes
of names and the record of deliveries taken in are published together, and a stop counts no
delivery twice and misses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.cleaning import clean_invoice_lines
from starloom.operators.profiling import delivery_month
from starloom.rules import UNKNOWN_DESCRIPTION
from starloom.schemas import LONG, STR, TableSpec
from starloom.sources.tables import NextVersion, read_table
from starloom.sources.workspace import stage_parquet


def _table(name: str, key: str, **columns) -> TableSpec:
    return TableSpec(name, T.StructType([T.StructField(*column) for column in columns.items()]), key)


VOTES = _table("description_votes", "stock_code", stock_code=STR, description=STR, votes=LONG, first_seen=LONG)
CHANGES = _table("name_changes", "stock_code", file_month=T.DateType(), stock_code=STR, old_description=STR, description=STR, votes=LONG)
DELIVERIES = _table("named_deliveries", "file_month", file_month=T.DateType())


def _added_up(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys, "description").agg(F.sum("votes").alias("votes"), F.min("first_seen").alias("first_seen"))


def _winner() -> Column:
    """The description with most votes, ties to the first seen; the unknown one only if alone."""
    unknown = F.col("description") == UNKNOWN_DESCRIPTION
    return F.min_by(F.struct("description", "votes"), F.struct(unknown, -F.col("votes"), F.col("first_seen")))


def name_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Names that are new or differ after each delivery.

    ``stored`` are the votes before; ``delivered`` those of each ``file_month``, taken in in order.
    """
    # only delivered products can change, and each month sees the votes up to its own
    months = delivered.select("stock_code", "file_month").distinct()
    events = delivered.withColumnRenamed("file_month", "voted").unionByName(
        stored.join(months.select("stock_code").distinct(), "stock_code", "left_semi").withColumn("voted", F.lit(None).cast("date"))
    )
    so_far = months.join(events, "stock_code").filter("voted is null or voted <= file_month")
    names = _added_up(so_far, "stock_code", "file_month").groupBy("stock_code", "file_month").agg(_winner().alias("now"))
    before = stored.groupBy("stock_code").agg(_winner().alias("before"))
    earlier = F.lag("now.description").over(Window.partitionBy("stock_code").orderBy("file_month"))
    told = names.join(before, "stock_code", "left").withColumn("old_description", F.coalesce(earlier, "before.description"))
    return told.filter(~F.col("old_description").eqNullSafe(F.col("now.description"))).select(
        "file_month", "stock_code", "old_description", "now.description", "now.votes")


def refresh_product_names(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """Take in the deliveries of ``raw`` that are not recorded yet; returns all changes of names so far.

    Deliveries must come oldest first; several may come at once.
    """
    with NextVersion(spark, warehouse) as version:
        dated = raw.withColumn("file_month", delivery_month(F.col("src_file"))).join(version.read(DELIVERIES), "file_month", "left_anti")
        clean = clean_invoice_lines(dated, strict=False, keep=("file_month",))
        delivered = stage_parquet(clean.groupBy("file_month", "stock_code", "description").agg(
            F.count(F.lit(1)).alias("votes"), F.min("src_order").alias("first_seen")), "delivered-votes")
        stored = version.read(VOTES)
        version.write(name_changes(stored, delivered), CHANGES, "append")
        version.write(_added_up(stored.unionByName(delivered.drop("file_month")), "stock_code"), VOTES)
        version.write(delivered.select("file_month").distinct(), DELIVERIES, "append")
    return read_table(spark, warehouse, CHANGES)
