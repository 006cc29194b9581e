"""SimHash fingerprints of documents, and the search for near ones.

Every word of a text votes on the 64 bits of its fingerprint: with its weight for a bit that is
set in the word's hash, against it otherwise.  A word weighs as much as it is long beyond three
signs (one at least), each time it occurs, so that short common words decide little.  Texts that
share most of their long words get fingerprints that differ in few bits.

To find all fingerprints within a Hamming radius r, the 64 bits are cut into r + 1 blocks.  Two
fingerprints that differ in at most r bits agree in a block at least, so a table keyed by each
block finds every such pair by an equality join.

Null texts count as empty.  A text without terms has the fingerprint 0.  Equal texts have equal
fingerprints, repeated rows keep their number, and no rows give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
#: Two counters of 32 bits share a 64-bit sum: bit i and bit i + 32 of the hashes.
_PAIR_MASK = (1 << 32) | 1


def votes(hash_: Column, weight: Column) -> list[Column]:
    """32 sums; the sum i holds the weights that set bit i below and bit i + 32 above."""
    return [
        F.sum(F.shiftrightunsigned(hash_, i).bitwiseAND(F.lit(_PAIR_MASK)) * weight).alias(f"votes_{i}")
        for i in range(BITS // 2)
    ]


def decided(total: Column) -> Column:
    """The fingerprint: each bit is set if more than half of the total weight is for it."""
    low = [F.shiftleft((F.col(f"votes_{i}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > total).cast("bigint"), i) for i in range(32)]
    high = [F.shiftleft((F.shiftrightunsigned(f"votes_{i}", 32) * 2 > total).cast("bigint"), i + 32) for i in range(32)]
    return reduce(lambda a, b: a.bitwiseOR(b), low + high)


def fingerprint(rows: DataFrame, key: list[str], text: str, name: str) -> DataFrame:
    """One row for each distinct ``key`` (a row's identity) with the fingerprint ``name`` of its text."""
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"\s+")
    found = rows.select(*key, F.explode(words).alias("word"))
    # white space at an end leaves an empty word, which has no vote
    weight = F.when(F.col("word") == "", 0).otherwise(F.greatest(F.char_length("word") - 3, F.lit(1))).cast("bigint")
    found = found.select(*key, F.xxhash64("word").alias("hash"), weight.alias("weight"))
    sums = found.groupBy(*key).agg(F.sum("weight").alias("weights"), *votes(F.col("hash"), F.col("weight")))
    return sums.select(*key, decided(F.col("weights")).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_text(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def within_radius(asked: DataFrame, stored: DataFrame, radius: int = 3, name: str = "fingerprint") -> DataFrame:
    """Pairs of distinct fingerprints (``asked``, ``found``, ``distance``) that differ in ``radius`` bits at most.

    Both inputs have a column ``name``; equal fingerprints of a side enter once, so that many
    copies of a document cost no more than one.
    """
    width, extra = divmod(BITS, radius + 1)
    sizes = [width + (block < extra) for block in range(radius + 1)]
    starts = [sum(sizes[:block]) for block in range(radius + 1)]

    def tables(rows: DataFrame, alias: str) -> DataFrame:
        # rotated so that the block comes first; its bits are the key of its table
        blocks = F.array(*[
            F.struct(
                F.lit(block).alias("block"),
                F.shiftrightunsigned(F.shiftleft(alias, BITS - start - size), BITS - size).alias("bits"),
            )
            for block, (start, size) in enumerate(zip(starts, sizes))
        ])
        return rows.select(F.col(name).alias(alias)).dropna().distinct().select(alias, F.inline(blocks))

    distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("found")))
    pairs = tables(asked, "asked").join(tables(stored, "found"), ["block", "bits"])
    return pairs.select("asked", "found", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(bucket, place, key, text, next_text, extra) in descending order of ``key``, nulls last.

    ``next_text`` is the text of the following row, and of the first row for the last one.  The
    rows are cut into ranges of the key.  Each range also gets the first row of the next one,
    marked as ``extra``, so no row has to look beyond its own range.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # keys are numbered downwards, so the ranges follow the order of the rows
    rows = rows.withColumn("turn", F.coalesce(-F.col("key").cast("double"), F.lit(float("inf"))))
    # a few ranges for each shuffle partition, so that partitions are about equally full
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("turn", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    splits = [-float("inf"), *sorted({x for x in cuts if abs(x) != float("inf")}), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="turn", outputCol="bucket").transform(rows)
        rows = rows.withColumn("bucket", F.col("bucket").cast("int"))
    else:
        rows = rows.withColumn("bucket", F.lit(0))
    # the first row of each range, as the last row of the range before it
    order = [F.col("turn"), F.sha2(F.col("text"), 256)]
    firsts = rows.groupBy("bucket").agg(F.min("turn").alias("turn"))
    before = F.lag("bucket").over(Window.partitionBy(F.lit(0)).orderBy("bucket"))
    last = F.max("bucket").over(Window.partitionBy(F.lit(0)))
    firsts = firsts.select("bucket", "turn", F.coalesce(before, last).alias("before"))
    heads = rows.join(firsts, ["bucket", "turn"])
    alone = F.row_number().over(Window.partitionBy("bucket").orderBy(*order)) == 1
    heads = heads.withColumn("alone", alone).where("alone").select(F.col("before").alias("bucket"), "turn", "key", "text", F.lit(True).alias("extra"))
    rows = rows.select("bucket", "turn", "key", "text", F.lit(False).alias("extra")).unionByName(heads)
    along = Window.partitionBy("bucket").orderBy("extra", *order)
    return rows.select(
        "bucket", F.row_number().over(along).alias("place"), "key", "text",
        F.coalesce(F.lead("text").over(along), F.lit("")).alias("next_text"), "extra",
    )


def edited(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as many first code points of ``following``."""
    length = F.char_length(text)
    third = F.floor(length / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), length - third), F.substring(following, F.lit(1), third))


def edit_study(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How near each document's fingerprint is to that of an edited version and of the next document."""
    rows = with_next_text(docs, key, text)
    changed = F.when(~F.col("extra"), edited(F.col("text"), F.col("next_text")))
    versions = [F.struct(F.lit(i).alias("version"), t.alias("text")) for i, t in enumerate((F.col("text"), changed))]
    rows = rows.select(
        "bucket", "place", "key", "extra", F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2(changed.cast("binary"), 256).alias("edited_sha256"),
        F.explode(F.array(*versions)).alias("one"),
    )
    identity = ["bucket", "place", "key", "extra", "n_chars", "edited_sha256", "version"]
    rows = rows.select(*identity[:-1], "one.version", "one.text").where("version = 0 or not extra")
    found = fingerprint(rows, identity, "text", "print")
    pair = found.groupBy(*identity[:-1]).agg(
        F.max(F.when(F.col("version") == 0, F.col("print"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("print"))).alias("changed"),
    )
    following = F.lead("own").over(Window.partitionBy("bucket").orderBy("place"))
    return pair.withColumn("following", following).where(~F.col("extra")).select(
        F.col("key").alias(key), "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
