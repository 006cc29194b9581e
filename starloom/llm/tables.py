"""The corpus tables as the jobs of this package read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (documents, pages, benchmark, labels) in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def crc_fold(key: str, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1, from the CRC-32 of its key's text; null keys: null."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % folds).cast("int")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True where the key falls into ``fold``; rows without a key always count as in it."""
    return F.coalesce(crc_fold(key, folds), F.lit(fold)) == fold


def bounded_share(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, chosen by a hash of ``key``; all of them if there are fewer.

    The choice depends on the keys and the row count alone, so a recomputed task and a second
    run take the same rows.
    """
    total = rows.count()
    if total <= most:
        return rows
    slots = 1 << 30
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("share")), F.lit(slots)) < int(slots * most / total)
    return rows.where(chosen)
