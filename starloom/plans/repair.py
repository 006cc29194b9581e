"""Repairing a warehouse that stores a customer or product under several keys.

Parquet tables enforce no unique rule, so two writers or a faulty load can store a member twice.
The repair keeps the smallest key of each member, moves all facts there and removes the other
rows, in one version of the warehouse: a run that stops has changed nothing, and the next one
finds the same work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACTS, TableSpec
from starloom.sources.tables import NextVersion, read_table
from starloom.sources.workspace import stage_parquet


def repeated_members(members: DataFrame, key: str, business_key: str) -> DataFrame:
    """(removed_key, kept_key, business_key) of members that have a row with a smaller key.

    Business keys are compared exactly; null is no business key.
    """
    kept = members.filter(F.col(business_key).isNotNull()).groupBy(F.col(business_key).alias("business_key")).agg(
        F.min(key).alias("kept_key"), F.max(key).alias("last_key"))
    several = kept.filter("last_key > kept_key").select("business_key", "kept_key")
    return members.join(several, F.col(business_key) == F.col("business_key")).filter(F.col(key) > F.col("kept_key")).select(
        F.col(key).alias("removed_key"), "kept_key", "business_key").distinct()


def move_keys(fact: DataFrame, key: str, moved: DataFrame) -> DataFrame:
    """``fact`` with the kept key wherever it used a removed one."""
    pairs = moved.select(F.col("removed_key").alias(key), F.col("kept_key").alias("_kept"))
    return fact.join(pairs, key, "left").withColumn(key, F.coalesce("_kept", key)).select(*fact.columns)


def _used(facts: list[DataFrame], key: str) -> DataFrame:
    counts = [fact.groupBy(F.col(key).alias("removed_key")).agg(F.count(F.lit(1)).alias("n")) for fact in facts]
    return reduce(DataFrame.unionByName, counts).groupBy("removed_key").agg(F.sum("n").alias("fact_rows"))


def repair_duplicate_members(spark: SparkSession, warehouse: str, dimensions: tuple[TableSpec, ...] = (DIM_CUSTOMER, DIM_PRODUCT)) -> DataFrame:
    """One row for each removed dimension row: table_name, removed_key, kept_key, business_key, fact_rows.

    ``fact_rows`` counts the rows that used the removed key.  Facts change in their keys only.
    """
    with NextVersion(spark, warehouse) as version:
        facts = {spec.name: read_table(spark, warehouse, spec, missing_ok=True) for spec in FACTS}
        changed, reports = set(), []
        for spec in dimensions:
            key, stored = spec.primary_key, read_table(spark, warehouse, spec)
            users = [name for name, fact in facts.items() if key in fact.columns]
            moved = repeated_members(stored, key, spec.business_key).join(
                _used([facts[name] for name in users], key), "removed_key", "left")
            moved = stage_parquet(moved.select(
                F.lit(spec.name).alias("table_name"), "removed_key", "kept_key", "business_key",
                F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")), "moved-members")
            reports.append(moved)
            if moved.isEmpty():
                continue
            version.write(stored.join(moved, F.col(key) == F.col("removed_key"), "left_anti"), spec)
            for name in users:
                facts[name] = move_keys(facts[name], key, moved)
                changed.add(name)
        for name in sorted(changed & version.tables.keys()):
            version.write(facts[name], name)
    return reduce(DataFrame.unionByName, reports)
