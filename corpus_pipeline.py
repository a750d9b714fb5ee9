"""The steps that turn raw documents into clean, tokenized training text.

Each step takes a session, the documents that the step before kept, and the folder that
holds the labels and the benchmark; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, near_copies, quality, surrogates
from strata.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; it learns from all labelled ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, out_col="_quality").filter("_quality >= 0.5").drop("_quality")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or similar ones."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data."""
    renewed = surrogates.replace_personal_data(docs, key=surrogates.secret_key(spark))
    return renewed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else renewed


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the text again."""
    ranks = byte_bpe.read_ranks()
    coded = byte_bpe.encode(docs, ranks, decoded_col="decoded")
    return coded.withColumn("is_exact", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("decoded")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents in ``sf_dir``; each result is stored before the next step."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
