"""The pipeline that turns raw documents into a training corpus.

Each stage takes the documents that the one before it kept and returns those that it keeps:
good ones, then harmless ones, then one of each group of near duplicates, then those without
benchmark passages.  The last stage drops and repeats documents so that the languages reach
their target weights.  Every stage's result is stored before the next one reads it.

Null texts count as empty, repeated rows are near duplicates of each other, and no documents give
none.  Columns beside the text and the key may have any name and pass through unchanged; only the
last stage replaces those named like the columns that it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.mixing import mix_to_targets
from starloom.llm.near_duplicates import keep_first_of_each
from starloom.llm.queries import LANGUAGE_WEIGHTS, LEAST_QUALITY, LEAST_TOXICITY, quality_model, toxicity_model
from starloom.llm.tables import corpus_table, free_name
from starloom.sources.workspace import stage_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    quality = free_name(docs, "quality")
    scored = quality_model(spark, sf_dir).score(docs, name=quality)
    return scored.where(F.col(quality) >= LEAST_QUALITY).drop(quality)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    toxicity = free_name(docs, "toxicity")
    scored = toxicity_model(spark, sf_dir).score(docs, name=toxicity)
    return scored.where(F.col(toxicity) < LEAST_TOXICITY).drop(toxicity)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as gives the languages their target weights."""
    mixed = mix_to_targets(docs, docs.withColumn("domain", F.col("lang")), LANGUAGE_WEIGHTS).where("copies > 0")
    copy = free_name(mixed, "copy")
    return mixed.select("*", F.explode(F.sequence(F.lit(1), "copies")).alias(copy)).drop(copy)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("benchmark passages", keep_uncontaminated),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_parquet(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
