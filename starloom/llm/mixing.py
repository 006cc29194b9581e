"""Mixing a corpus to target weights when documents belong to domains only softly.

A naive Bayes classifier learned from a table of labelled texts gives every document a
probability for each domain.  A document read at rate r then adds r times its tokens to the
domains, shared out by these probabilities.  The rates that bring the expected tokens of all
domains to their targets are found by projected gradient descent on the squared errors: each
round sums the domains over all documents in one distributed pass, moves every rate against
the errors of its domains, and cuts it off at 0.  Only one number for each domain and round
comes back to the session, and a rate is a function of these numbers and its own document.

Documents without words have no tokens to share and keep the rate 1; null texts count as
empty.  Targets of domains that no labelled text belongs to are left out, and the others
scaled up.  Repeated rows get equal rates, no rows give no rows, and without any labelled
text every rate is 1.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import bounded_share
from starloom.sources.workspace import stage_parquet

#: Most labelled texts that the classifier is fitted on; rates always rest on every document.
MAX_LABELLED = 10_000
WORD_BUCKETS = 1 << 14
#: The descent ends when no domain is further from its target than this share of all tokens,
#: or when a round no longer brings the errors down by a hundredth.
NEAR_ENOUGH = 1e-6


def _vectors(rows: DataFrame) -> DataFrame:
    """Adds ``_words`` and the normalised vector of hashed words."""
    rows = rows.withColumn("_words", F.split(F.trim(F.coalesce("_text", F.lit(""))), r"\s+"))
    rows = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS).transform(rows)
    return Normalizer(inputCol="_counts", outputCol="_vector").transform(rows)


def fit_domains(
    labelled: DataFrame, text: str = "text", domain: str = "domain", key: str = "doc_id",
    max_labelled: int = MAX_LABELLED,
) -> tuple[NaiveBayesModel | None, list[str]]:
    """A classifier and the names of its classes, from labelled texts (null domains are left out).

    About ``max_labelled`` of them are used, chosen by a hash of ``key``.
    """
    rows = bounded_share(labelled.where(F.col(domain).isNotNull()), key, max_labelled)
    rows = rows.select(F.col(text).alias("_text"), F.col(domain).cast("string").alias("_domain"))
    names = sorted(row[0] for row in rows.select("_domain").distinct().collect())
    if not names:
        return None, []
    number = F.array_position(F.array(*map(F.lit, names)), F.col("_domain")) - 1
    fitted = NaiveBayes(
        featuresCol="_vector", labelCol="_number", probabilityCol="_probability",
        rawPredictionCol="", predictionCol="", smoothing=0.1,
    ).fit(_vectors(rows).select("_vector", number.cast("double").alias("_number")))
    return fitted, names


def _rate(share: Column, rounds: list[list[float]]) -> Column:
    """A document's rate after the given rounds, each with one pull for every domain."""
    rate = F.lit(1.0)
    for pulls in rounds:
        rate = F.greatest(F.lit(0.0), rate - reduce(add, [share[k] * pull for k, pull in enumerate(pulls)]))
    return rate


def solve_rates(shares: DataFrame, targets: list[float], most_rounds: int = 50) -> list[list[float]]:
    """The rounds of the descent for rows (tokens, share), with a target in tokens for each domain."""
    domains = range(len(targets))
    sums = lambda weight: [F.sum(F.col("tokens") * weight * F.col("share")[k]) for k in domains]
    size = [x or 0.0 for x in shares.agg(*sums(F.lit(1.0))).first()]
    total, rounds, found, before = sum(size), [], size, float("inf")
    for _ in range(most_rounds):
        errors = [have - want for have, want in zip(found, targets)]
        # steps scaled by the domains' sizes always converge, so no step length has to be found
        loss = sum(error**2 / x for error, x in zip(errors, size) if x)
        if max(map(abs, errors)) <= NEAR_ENOUGH * total or loss > 0.99 * before:
            break
        before = loss
        rounds.append([error / x if x else 0.0 for error, x in zip(errors, size)])
        found = [x or 0.0 for x in shares.agg(*sums(_rate(F.col("share"), rounds))).first()]
    return rounds


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
    key: str = "doc_id", text: str = "text", domain: str = "domain", keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``domain_pred``, ``n_tokens``, ``rate`` and ``copies``, and without the text if asked.

    ``rate`` is how often a document is to be read for the domains to have shares of all tokens
    in proportion to ``targets``; ``copies`` is a whole number with the rate as its mean, fixed
    by the document's key and text.
    """
    added = ("domain_pred", "n_tokens", "rate", "copies")
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added and (keep_text or c != text)]
    rows = docs.select(F.struct(*columns).alias("_row"), F.col(f"`{text}`").cast("string").alias("_text"))
    chance = F.pmod(F.xxhash64(F.col(f"_row.`{key}`"), "_text"), F.lit(1 << 30)) / float(1 << 30)
    model, names = fit_domains(labelled, text, domain, key)
    wanted = {name: float(targets[name]) for name in names if targets.get(name, 0) > 0}
    if model is None or not wanted:
        words = F.size(F.filter(F.split(F.coalesce("_text", F.lit("")), r"\s+"), lambda word: word != ""))
        return rows.select(
            "_row.*", F.lit(None).cast("string").alias("domain_pred"), words.cast("bigint").alias("n_tokens"),
            F.lit(1.0).alias("rate"), F.lit(1).alias("copies"),
        )
    scored = model.transform(_vectors(rows)).select(
        "_row", F.when(F.col("_words")[0] == "", 0).otherwise(F.size("_words")).cast("bigint").alias("tokens"),
        vector_to_array("_probability").alias("share"), chance.alias("chance"),
    )
    # the rounds read two narrow columns of the stored table again and again
    scored = stage_parquet(scored, "domain-shares")
    tokens = scored.agg(F.sum("tokens")).first()[0] or 0
    goal = [tokens * wanted.get(name, 0.0) / sum(wanted.values()) for name in names]
    rate = _rate(F.col("share"), solve_rates(scored.select("tokens", "share"), goal))
    best = F.element_at(F.array(*map(F.lit, names)), F.array_position("share", F.array_max("share")).cast("int"))
    has_words = F.col("tokens") > 0
    rated = scored.withColumn("rate", F.when(has_words, rate).otherwise(1.0))
    return rated.select(
        "_row.*", F.when(has_words, best).alias("domain_pred"), F.col("tokens").alias("n_tokens"), "rate",
        F.floor(F.col("rate") + F.col("chance")).cast("int").alias("copies"),
    )
