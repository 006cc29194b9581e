"""Jobs over the corpus tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import contamination, is_contaminated
from starloom.llm.embedding_duplicates import link_embeddings
from starloom.llm.fingerprints import edit_study, within_radius
from starloom.llm.language_id import fit_profiles
from starloom.llm.language_model import score_texts
from starloom.llm.mixing import mix_to_targets
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.page_text import extract_text
from starloom.llm.quality_classifier import QualityModel, fit_quality
from starloom.llm.tables import corpus_table, in_fold
from starloom.llm.target_sampling import sample_towards
from starloom.llm.toxicity import ToxicityModel, fit_toxicity
from starloom.llm.url_filter import filter_urls
from starloom.sources.workspace import stage_parquet

#: Scores from which a document counts as good, and as toxic.
LEAST_QUALITY, LEAST_TOXICITY = 0.7, 0.3

#: Target shares of all tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

#: A blocked top-level domain and host path, each with an exception below or beside it.
URL_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def labelled_documents(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Documents outside the held-out quarter with a value of ``label``, named ``label``."""
    labels = corpus_table(spark, folder, "labels").select("doc_id", F.col(label).alias("label"))
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    return docs.where(~in_fold("doc_id", 4, 2)).join(labels.dropna().dropDuplicates(["doc_id"]), "doc_id")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    return fit_quality(labelled_documents(spark, folder, "quality"), metadata=("n_chars",))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(labelled_documents(spark, folder, "toxic"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    scored = quality_model(spark, folder).score(docs, keep_text=False)
    return scored.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, folder).score(docs, keep_text=False)
    return scored.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page's URL, with the rule that decided it."""
    return filter_urls(corpus_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = fit_profiles(docs.where(~in_fold("doc_id", 4, 2)))
    return profiles.identify(docs.select("doc_id", "text"), keep_text=False).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat 13-word passages of benchmark items."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "class_id", "class_size", "is_first")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how near they are.

    ``n_near`` counts the other fingerprints of the corpus within three bits, for documents whose
    key is divisible by 100; for all others it is null.
    """
    found = stage_parquet(edit_study(corpus_table(spark, folder, "documents").select("doc_id", "text")), "fingerprints")
    number = F.conv("fingerprint", 16, -10).cast("bigint").alias("fingerprint")
    asks = F.col("doc_id") % 100 == 0
    near = within_radius(found.where(asks).select(number), found.select(number)).groupBy("asked").agg(
        F.count_if(F.col("distance") > 0).alias("n_near")
    )
    counted = found.where(asks).select("doc_id", "fingerprint", number.alias("asked")).join(near, "asked")
    counted = counted.select("doc_id", "fingerprint", "n_near").distinct()
    return found.join(counted, ["doc_id", "fingerprint"], "left").select(*found.columns, "n_near")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read every document for the languages to reach their target weights."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    labelled = docs.withColumnRenamed("lang", "domain")
    return mix_to_targets(docs.select("doc_id", "text"), labelled, LANGUAGE_WEIGHTS, keep_text=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under word frequencies and under the language model."""
    docs = corpus_table(spark, folder, "documents")
    return score_texts(docs.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "text"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's language."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    drawn = sample_towards(docs, corpus_table(spark, folder, "benchmark"), keep_text=False)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates every embedding has, and the group it belongs to."""
    return link_embeddings(corpus_table(spark, folder, "embeddings"))
