"""A hierarchical Pitman-Yor language model, fitted and applied on the cluster.

Every word is the context of one restaurant: the words that follow it are customers, who sit
down at a table that serves their word or open a new one.  Every table is a customer of the
parent restaurant that all contexts share, whose own parent is uniform over the words seen and
one for all unseen.  The seating is drawn by Gibbs sampling: in each sweep all customers of a
dish (a word in a context) leave and are seated anew, given the other dishes.  Only the number
of tables matters for the probabilities, so it is drawn directly from its distribution, which
does not depend on the seating before.  The numbers are averaged over several sweeps.

A probability is that of the shared restaurant times what its context leaves to it, times a gain
if the pair was seen.  The first two belong to single words and the gains to pairs; all are
tables, joined to the texts.  Pairs are told apart by 64-bit hashes of their words.

Texts are split at ASCII white space, with A-Z in lower case, and closed by an end token, so a
null or empty text has one token.  Documents without a key are held out.  Repeated rows get
equal scores, no rows give no rows, and without training text every word is unseen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_text import segment_sums, slices, text_bytes
from starloom.sources.workspace import stage_parquet

#: Most words whose figures are sent to every task; those of all others are joined.
HEAD = 250_000
STRENGTH = 1.0
#: Sweeps over all customers: first to settle, then those whose seatings are averaged.
SETTLE, AVERAGED = 2, 2
#: Up to so many customers of a dish, the distribution of their tables is tabulated.
TABULATED = 64

END = b""

#: Tables of the seating distributions by what they depend on.  They travel with the functions
#: that use them, which ``functools.cache`` would tie to an installed package.
_KNOWN: dict[tuple, tuple[np.ndarray, ...]] = {}


def tokens(text: bytes) -> list[bytes]:
    """The words of a text and the end token."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, trained, total): how often each token occurs in training texts and in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}

        def rows():
            for trained, counter in found.items():
                counts = pa.array(counter.values(), pa.int64())
                none = pa.array(np.zeros(len(counter), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counter.keys(), pa.binary()), counts if trained else none, counts], names=["word", "trained", "total"]
                )
                counter.clear()

        for part in slices(batches, "text"):
            for text, held_out in zip(text_bytes(part.column("text")), part.column("held_out").to_pylist()):
                found[not held_out].update(tokens(text))
            if sum(map(len, found.values())) > 1_000_000:
                yield from rows()
        yield from rows()

    counted = docs.select("text", "held_out").mapInArrow(count, "word binary, trained bigint, total bigint")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def count_from(sizes: list[tuple[int, int]], most: int) -> int:
    """The smallest count that at most ``most`` words reach, given (count, words with it)."""
    held, least = 0, 1 + max((size for size, _ in sizes), default=0)
    for size, words in sorted(sizes, reverse=True):
        held += words
        if held > most or size < 1:
            break
        least = size
    return least


def _partitions(discount: float) -> np.ndarray:
    """Logarithms of generalised Stirling numbers: row n, column t for n customers at t tables."""
    if ("partitions", discount, TABULATED) in _KNOWN:
        return _KNOWN["partitions", discount, TABULATED][0]
    logs = np.full((TABULATED + 1, TABULATED + 1), -np.inf)
    logs[0, 0] = 0.0
    for n in range(TABULATED):
        t = np.arange(1, n + 2)
        with np.errstate(divide="ignore"):
            logs[n + 1, 1 : n + 2] = np.logaddexp(logs[n, : n + 1], np.log(np.maximum(n - discount * t, 0)) + logs[n, 1 : n + 2])
    _KNOWN["partitions", discount, TABULATED] = (logs,)
    return logs


def _shares(customers: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
    """Probability of 0, 1, 2, ... tables for up to ``TABULATED`` customers."""
    logs = _partitions(discount)[customers] + np.arange(TABULATED + 1) * np.log(pull)[:, None]
    shares = np.exp(logs - logs.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _start(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected tables of ``TABULATED`` customers over a grid of logarithms of the pull."""
    if ("start", discount, TABULATED) not in _KNOWN:
        grid = np.linspace(-60, 40, 4001)
        expected = _shares(np.full(len(grid), TABULATED), np.exp(grid), discount) @ np.arange(TABULATED + 1)
        _KNOWN["start", discount, TABULATED] = (grid, expected)
    return _KNOWN["start", discount, TABULATED]


def expected_tables(customers: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
    """Expected tables of more than ``TABULATED`` customers of a dish.

    With one more customer the expectation E grows by (pull - discount * variance) / (n + pull -
    discount * E), and the variance is pull * dE/dpull.  Along the curves pull = a * exp(discount
    * s) this has the solution used here, which starts from the tabulated distribution.
    """
    grid, start = _start(discount)
    low, high = np.zeros(len(customers)), np.full(len(customers), 60.0)
    for _ in range(50):
        s = (low + high) / 2
        a = pull * np.exp(-discount * s)
        shift = a - discount * np.interp(np.log(a), grid, start)
        beyond = (TABULATED + shift) * np.exp(s) > customers + shift
        low, high = np.where(beyond, low, s), np.where(beyond, s, high)
    return np.interp(np.log(a), grid, start) + (pull - a) / discount


def draw_tables(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish after all its customers were seated anew; ``pull`` is the weight of a new table."""
    tables = np.ones(len(customers), np.int64)
    for at in np.array_split(np.flatnonzero((customers > 1) & (customers <= TABULATED)), len(customers) // 20_000 + 1):
        ends = np.cumsum(_shares(customers[at], pull[at], discount), axis=1)
        tables[at] = np.minimum((ends < random.random(len(at))[:, None]).sum(axis=1), customers[at])
    many = np.flatnonzero(customers > TABULATED)
    if len(many):
        n, a = customers[many], pull[many]
        more = np.maximum(expected_tables(n, a, discount) - 1, 1e-12)
        spread = (expected_tables(n, a * 1.01, discount) - expected_tables(n, a / 1.01, discount)) / (2 * np.log(1.01))
        # tables beyond the first are binomial with the right mean and variance
        trials = np.clip(np.ceil(more / np.clip(1 - spread / more, 1e-6, 1)), 1, n - 1).astype(np.int64)
        tables[many] += random.binomial(trials, np.minimum(more / trials, 1))
    return tables


def _drawn(rows: DataFrame, discount: float, turn: int) -> DataFrame:
    """``rows`` with new ``tables`` for the customers ``n`` and the ``pull`` of each, which is dropped."""
    kept = [c for c in rows.columns if c not in ("pull", "tables")]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                n, pull = batch.column("n").to_numpy(), batch.column("pull").to_numpy()
                random = np.random.default_rng([turn, batch.column("word")[0].as_py() % (1 << 63), len(batch)])
                tables = pa.array(draw_tables(n, pull, discount, random))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], tables], names=[*kept, "tables"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(draw, f"{schema}, tables bigint")


def hashed_tokens(text: str) -> Column:
    """Hashes of the tokens of a text, as ``tokens`` cuts them."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, "[ \\t\\n\\x0B\\f\\r]+"), lambda word: word != "")
    return F.transform(F.concat(words, F.array(F.lit(""))), lambda word: F.xxhash64(word))


def each_pair(said: str) -> Column:
    """One row (context, word) for each token; the end comes before the first."""
    before = F.concat(F.slice(said, -1, 1), F.slice(said, 1, F.size(said) - 1))
    return F.inline(F.arrays_zip(before.alias("context"), F.col(said).alias("word")))


@dataclass(frozen=True)
class LanguageModel:
    """Base-10 logarithms of probabilities, as tables.

    ``words`` has (word, trained, total, key, shared, left): the shared probability of a word and the share
    that it leaves to that restaurant as a context.  ``pairs`` has (context, word, gain) of seen pairs.
    """

    words: DataFrame
    pairs: DataFrame
    train_tokens: int
    train_words: int
    unseen: float

    def base(self, trained: Column | np.ndarray) -> Column | np.ndarray:
        """Add-one probability of a word by its training count."""
        return (trained + 1) / (self.train_tokens + self.train_words + 1)


def fit_language_model(docs: DataFrame, words: DataFrame) -> LanguageModel:
    """Fit on the rows (text, held_out) that are not held out; ``words`` are their counts."""
    said = docs.where(~F.col("held_out")).select(hashed_tokens("text").alias("said"))
    pairs = stage_parquet(said.select(each_pair("said")).groupBy("context", "word").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    once, twice = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = _discount(once, twice)
    size = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    train_tokens, train_words = size
    even = 1 / (train_words + 1)

    def by_word(rows: DataFrame, tables: Column) -> DataFrame:
        """(key, opened, n): tables in the restaurant of each word, and those that serve it."""
        sides = [rows.groupBy(F.col(side).alias("key")).agg(F.sum(tables).alias(name)) for side, name in (("context", "opened"), ("word", "served"))]
        return sides[0].join(sides[1], "key", "full").na.fill(0.0)

    # a single customer has one table whatever is drawn
    single = stage_parquet(by_word(pairs.where("n = 1"), F.lit(1.0)), "single-pairs")
    dishes = pairs.where("n > 1").withColumn("total", F.lit(0))

    def restaurants(dishes: DataFrame, tables: Column, turn: int) -> DataFrame:
        """(key, opens, shared): weight of new tables in each restaurant, and shared probabilities."""
        found = single.unionByName(by_word(dishes, tables)).groupBy("key").agg(F.sum("opened").alias("opened"), F.sum("served").alias("served"))
        found = found.withColumn("n", F.ceil("served").cast("bigint"))
        pull = (STRENGTH + discount * train_words) * even
        found = _drawn(found.withColumn("word", F.col("key")).withColumn("pull", F.lit(pull)), discount, turn)
        found = stage_parquet(found.drop("word"), "restaurants")
        customers, shared = found.agg(F.coalesce(F.sum("served"), F.lit(0.0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
        rest = (STRENGTH + discount * shared) * even
        return found.select(
            "key", (STRENGTH + discount * F.col("opened")).alias("opens"),
            ((F.col("served") - discount * F.col("tables") + rest) / (STRENGTH + customers)).alias("shared"),
        ), rest / (STRENGTH + customers)

    def seated(rows: DataFrame, state: DataFrame) -> DataFrame:
        rows = rows.join(state.select(F.col("key").alias("context"), "opens"), "context")
        return rows.join(state.select(F.col("key").alias("word"), "shared"), "word").withColumn("pull", F.col("opens") * F.col("shared")).drop("opens", "shared")

    # the expected number of tables grows as a power of the customers
    state, unseen = restaurants(dishes, F.pow("n", F.lit(discount)), 0)
    for turn in range(1, SETTLE + AVERAGED + 1):
        dishes = _drawn(seated(dishes, state), discount, turn)
        if turn > SETTLE:
            dishes = dishes.withColumn("total", F.col("total") + F.col("tables").cast("int"))
        dishes = stage_parquet(dishes, "seatings")
        if turn < SETTLE + AVERAGED:
            state, unseen = restaurants(dishes, F.col("tables").cast("double"), turn)
    average = F.col("total") / AVERAGED
    state, unseen = restaurants(dishes, average, turn + 1)
    tables = pairs.where("n = 1").select("context", "word", "n", F.lit(1.0).alias("tables"))
    tables = tables.unionByName(dishes.select("context", "word", "n", average.alias("tables")))
    gains = seated(tables, state).select(
        "context", "word", F.log10(1 + (F.col("n") - discount * F.col("tables")) / F.col("pull")).cast("float").alias("gain")
    )
    words = words.withColumn("key", F.xxhash64("word")).join(state, "key", "left").select(
        "word", "trained", "total", "key", F.log10(F.coalesce("shared", F.lit(unseen))).alias("shared"),
        F.log10(F.coalesce("opens", F.lit(STRENGTH)) / (STRENGTH + F.col("trained"))).alias("left"),
    )
    return LanguageModel(stage_parquet(words, "model-words"), gains, train_tokens, train_words, unseen)


def _discount(once: int, twice: int) -> float:
    """The usual estimate from the numbers of things seen once and twice, kept inside (0, 1)."""
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)


def score_texts(docs: DataFrame, text: str = "text", held_out: str = "held_out") -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows that are not ``held_out``.  ``base_score`` is the base-10
    logarithm of the text's probability under add-one word frequencies and ``score`` that of the
    model; the perplexity of a text is 10 ** (-score / n_tokens).
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text}`").cast("string").alias("text"), F.coalesce(F.col(f"`{held_out}`"), F.lit(True)).alias("held_out"))
    words = stage_parquet(count_words(rows), "word-counts")
    model = fit_language_model(rows, words)

    sizes = [(row["total"], row["n"]) for row in words.groupBy("total").agg(F.count(F.lit(1)).alias("n")).collect()]
    common = F.col("total") >= count_from(sizes, HEAD)
    own = (F.col("shared") + F.col("left")).alias("own")
    head = model.words.where(common).select("word", "trained", own).toArrow()
    figures = dict(zip(head.column("word").to_pylist(), zip(head.column("trained").to_pylist(), head.column("own").to_pylist())))
    known = docs.sparkSession.sparkContext.broadcast(figures)
    add_one = 1 / (model.train_tokens + model.train_words + 1)
    kind = rows.schema["row"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        figures, missing = known.value, (-1, 0.0)
        for part in slices(batches, "text"):
            said = [tokens(text) for text in text_bytes(part.column("text"))]
            lengths = np.array([len(text) for text in said], np.int64)
            flat = [word for text in said for word in text]
            found = np.array([figures.get(word, missing) for word in flat], np.float64).reshape(-1, 2)
            trained, own = found[:, 0], found[:, 1]
            held = trained >= 0
            base = np.where(held, np.log10((np.maximum(trained, 0) + 1) * add_one), 0.0)
            ends = np.concatenate([[0], np.cumsum(segment_sums(~held, lengths))]).astype(np.int32)
            others = pa.array([flat[at] for at in np.flatnonzero(~held)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"), pa.array(lengths), pa.array(segment_sums(trained > 0, lengths).astype(np.int64)),
                    pa.array(segment_sums(base, lengths)),
                    pa.array(segment_sums(own, lengths)),
                    pa.ListArray.from_arrays(ends, others), part.column("said"),
                ],
                names=["row", "n_tokens", "n_known", "base_score", "score", "others", "said"],
            )

    schema = f"row {kind}, n_tokens bigint, n_known bigint, base_score double, score double, others array<binary>, said array<bigint>"
    # the number is fixed once the table is written
    scored = stage_parquet(
        rows.select("row", "text", hashed_tokens("text").alias("said")).mapInArrow(score, schema).withColumn("id", F.monotonically_increasing_id()), "scored-texts"
    )
    # words whose counts were not at hand get them by a join, and each text the sum over its own
    seen = F.coalesce("trained", F.lit(0))
    others = scored.select("id", F.explode("others").alias("word")).join(model.words.where(~common).select("word", "trained", own), "word", "left")
    others = others.groupBy("id").agg(
        F.count_if(seen > 0).alias("more_known"), F.sum(F.log10(model.base(seen))).alias("more_base"),
        F.sum("own").alias("more_score"),
    )
    gains = scored.select("id", each_pair("said")).join(model.pairs, ["context", "word"]).groupBy("id").agg(F.sum("gain").alias("gain"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.drop("others", "said").join(others, "id", "left").join(gains, "id", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + zero("more_base")).alias("base_score"), (F.col("score") + zero("more_score") + zero("gain")).alias("score"),
    )
