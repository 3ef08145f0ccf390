"""Turn raw documents into training data: drop bad ones, copies and benchmark leaks, mask secrets, and encode.

Each stage takes the session, the documents that its predecessor kept, and the folder of tables, and
returns the documents it keeps with their columns; the last one returns token ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, quality, secret_scan, simhash, tokens
from shoplens.llm.queries import rank_file
from shoplens.session import ensure_checkpoint_dir, run_dir


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents unlike those labelled as good go."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials in the texts are masked; ``n_chars`` follows the text."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in masked.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts become token ids, with their number."""
    return tokens.encode(docs, rank_file()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", drop_bad),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
