"""Dense surrogate keys and ordered numbering, computed in parallel.

A key that numbers rows 1, 2, 3, ... in a global order is usually written as a
``row_number()`` over an unpartitioned window, which funnels every row through one task.
Here the rows are range-partitioned and sorted on the order columns, staged once with a
reliable checkpoint so their partitions are fixed, and counted per partition.  The running
offset of each partition (one number per partition, a bounded list) is added to the row's
position inside its partition, which ``monotonically_increasing_id`` provides without any
further shuffle.  The order columns must make the order total (unique).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.workspace import stage, stage_parquet

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the lower 33 bits


def stage_sorted(df: DataFrame, order_cols) -> DataFrame:
    """Range-partition and sort by ``order_cols``, then stage; partition i precedes i+1."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return stage(df.repartitionByRange(*cols).sortWithinPartitions(*cols))


def partition_counts(staged: DataFrame, conditions: dict[str, Column]) -> dict[str, list[int]]:
    """Rows per staged partition that satisfy each condition, in one pass."""
    pid = F.spark_partition_id().alias("_part")
    aggs = [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    rows = staged.groupBy(pid).agg(*aggs).collect()
    size = 1 + max((r["_part"] for r in rows), default=-1)
    out = {name: [0] * size for name in conditions}
    for r in rows:
        for name in conditions:
            out[name][r["_part"]] = r[name]
    return out


def _offset_column(counts: list[int], start: int) -> Column:
    offsets, running = [], start
    for c in counts:
        offsets.append(running)
        running += c
    if not offsets:
        return F.lit(start).cast("long")
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.spark_partition_id() + 1)


def number_staged(staged: DataFrame, key_col: str, counts: list[int], where: Column | None = None,
                  start: int = 1) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... over the staged order, restricted to ``where``.

    ``counts`` are the per-partition counts of the rows that ``where`` keeps.
    """
    rows = staged if where is None else staged.filter(where)
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    return rows.withColumn(key_col, _offset_column(counts, start) + position)


def with_dense_key(df: DataFrame, order_cols, key_col: str, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in the order of ``order_cols``."""
    staged = stage_sorted(df, order_cols)
    counts = partition_counts(staged, {"n": F.lit(True)})["n"]
    return number_staged(staged, key_col, counts, start=start)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 when the table is empty."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def ordered_prefix_sum(df: DataFrame, order_cols, value_col: str, rank_col: str, prior_col: str) -> DataFrame:
    """Add a dense rank in ``order_cols`` order and the sum of ``value_col`` over all earlier rows.

    Partition totals (one per partition) give each partition's starting sum; inside a
    partition a window over that partition alone adds the running part.
    """
    from pyspark.sql import types as T

    staged = stage_sorted(df, order_cols)
    dtype = staged.schema[value_col].dataType
    lit_type = f"decimal(38,{dtype.scale})" if isinstance(dtype, T.DecimalType) else "double"
    rows = staged.groupBy(F.spark_partition_id().alias("_part")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value_col).alias("s")
    ).collect()
    size = 1 + max((r["_part"] for r in rows), default=-1)
    counts, sums = [0] * size, [0] * size
    for r in rows:
        counts[r["_part"]], sums[r["_part"]] = r["n"], r["s"] or 0
    starts, running = [], 0
    for s in sums:
        starts.append(running)
        running += s
    start_col = (
        F.element_at(F.array(*[F.lit(v).cast(lit_type) for v in starts]), F.spark_partition_id() + 1)
        if starts else F.lit(0).cast(lit_type)
    )
    numbered = number_staged(staged, rank_col, counts).withColumns(
        {"_part": F.spark_partition_id(), "_start": start_col}
    )
    w = Window.partitionBy("_part").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.col("_start") + F.coalesce(F.sum(value_col).over(w), F.lit(0).cast(lit_type))
    return numbered.withColumn(prior_col, prior.cast(lit_type)).drop("_part", "_start")


def bucket_width(lines: DataFrame, col: str, most: int) -> tuple[int, int]:
    """The lowest value of ``col``, a whole number, and how many consecutive values make a bucket.

    Values are unique, so no bucket holds more rows than its width, which is at most ``most``;
    small tables get narrower buckets, about one for each shuffle partition.
    """
    low, high = lines.agg(F.min(col), F.max(col)).first()
    if low is None:
        return 0, most
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return low, max(1, min(most, -(-(high - low + 1) // partitions)))


def number_flagged(lines: DataFrame, bucket: str, order: str, keys: dict[str, str]) -> DataFrame:
    """For each (flag, key) of ``keys``: number the flagged rows 1, 2, 3, ... in ``order``; others: null.

    Bucket order must be value order.  A key is the count of flagged rows in earlier buckets,
    from a table with one row for each bucket, plus the running count inside the row's own.
    """
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    counts = lines.groupBy(bucket).agg(*[F.count_if(F.col(flag)).alias(flag) for flag in keys])
    before = counts.select(bucket, *[
        F.coalesce(F.sum(flag).over(earlier), F.lit(0)).alias(f"_{flag}_before") for flag in keys
    ])
    joined = lines.join(before, bucket)
    running = {key: F.col(f"_{flag}_before") + F.sum(F.col(flag).cast("long")).over(so_far) for flag, key in keys.items()}
    return joined.select(*lines.columns, *[F.when(F.col(flag), running[key]).alias(key) for flag, key in keys.items()])


#: Ranks are looked up in shelves of 4096 consecutive order values, 64 words of 64 bits each.
_SHELF_BITS, _WORD_BITS = 12, 6
DEFAULT_BROADCAST_SHELVES = 500_000


def flagged_ranks(lines: DataFrame, flag: str, order: str) -> DataFrame | None:
    """Where the rows with ``flag`` lie among the values of ``order``, one bit for each value.

    ``with_rank`` reads a row's number from it, so that rows are numbered in order without being
    sorted or moved.  None if a value is missing or repeated, since then one bit cannot stand for a row.
    """
    flagged = lines.filter(F.col(flag))
    words = flagged.groupBy(F.shiftright(order, _WORD_BITS).alias("_word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({order} & 63 as int)))").alias("bits")
    ).withColumn("_shelf", F.shiftright("_word", _SHELF_BITS - _WORD_BITS))
    so_far = Window.partitionBy("_shelf").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    counted = words.withColumn("before", F.coalesce(F.sum(F.bit_count("bits")).over(so_far), F.lit(0)).cast("int"))
    word = F.struct(F.col("_word").bitwiseAND(63).cast("short").alias("word"), "bits", "before")
    shelves = counted.groupBy("_shelf").agg(F.collect_list(word).alias("w"), F.sum(F.bit_count("bits")).alias("_rows"))
    ranks = stage_parquet(ordered_prefix_sum(shelves, ["_shelf"], "_rows", "_rank", "_earlier").select(
        "_shelf", F.col("_earlier").cast("long").alias("_earlier"), F.col("w.word").alias("_words"),
        F.col("w.bits").alias("_bits"), F.col("w.before").alias("_before"), "_rows",
    ), "ranks")
    return ranks if (ranks.agg(F.sum("_rows")).first()[0] or 0) == flagged.count() else None


def with_rank(lines: DataFrame, ranks: DataFrame, order: str, key: str, start: int = 1) -> DataFrame:
    """Number flagged rows ``start``, ``start`` + 1, ... in ``order`` by their ``flagged_ranks``."""
    at = F.array_position("_words", F.shiftright(order, _WORD_BITS).bitwiseAND(63).cast("short")).cast("int")
    up_to = F.expr(f"shiftrightunsigned(-1L, 63 - cast({order} & 63 as int))")
    inside = F.element_at("_before", at) + F.bit_count(F.element_at("_bits", at).bitwiseAND(up_to))
    joined = lines.withColumn("_shelf", F.shiftright(order, _SHELF_BITS)).join(
        broadcast_up_to(ranks.drop("_rows"), DEFAULT_BROADCAST_SHELVES), "_shelf")
    return joined.select(*lines.columns, (F.col("_earlier") + inside + F.lit(start - 1)).cast("long").alias(key))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be sent to every executor in joins unless it has more than ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df
