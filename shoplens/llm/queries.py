"""Each operator applied to whole tables of a folder, with its results reduced to digests and counts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    clustering,
    decontamination,
    language_model,
    licenses,
    quality,
    secret_scan,
    sharding,
    simhash,
    tokens,
    topk,
    toxicity,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The tokenizer's rank file in the folder named by ``TOKENIZER_DIR``."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items found in it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.match_benchmark(docs, _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.items.item_id"))
    return found.select(
        "doc_id", "matches.n_words", "matches.n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("matches.n_hit") > 0).alias("contaminated"),
        F.array_max("matches.items.words").alias("longest_match"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: what its WARC record holds, and where it stands in the index of all archives."""
    pages = _table(spark, folder, "pages")
    # Pages carry no time of capture; their ids follow the order of the crawl.
    return warc.archived_captures(pages, captured=F.timestamp_seconds(F.col("page_id")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and digest of its tokens, and the digest of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = tokens.encode(docs, rank_file()).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "token_ids",
    )
    return tokens.decode(coded, rank_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Per document: its shard and place there, and its shard if there were one more."""
    docs = _table(spark, folder, "documents")
    body = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(body) + 16).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.rendezvous(F.col("doc_id"), dict.fromkeys(range(shards), 1.0)).alias("shard"),
        sharding.rendezvous(F.col("doc_id"), dict.fromkeys(range(shards + 1), 1.0)).alias("grown_shard"),
    )
    return sharding.number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and key-like string: where it begins, and whether it is a secret."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    return found.select("doc_id", "start", F.length("candidate").alias("length"), "probability", "is_secret")


def _remainder(n: int) -> Column:
    """Splits documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log-probability under a model learnt from nine tenths of the documents."""
    scored = language_model.score_texts(_table(spark, folder, "documents"), _remainder(10) != 0)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def quality_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its importance for a corpus like the good documents, and whether it is drawn."""
    return quality.quality_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, by a model trained on three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(_remainder(4) != 2))
    return toxicity.score_texts(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster, its squared distance there, and these distances summed over the cluster and over all."""
    found = clustering.k_means(_table(spark, folder, "embeddings"))
    digests = spark.createDataFrame(
        [(c, hashlib.sha256(",".join(map(str, at)).encode()).hexdigest()) for c, at in enumerate(found.centroids)],
        "cluster int, centroid_sha256 string")

    def inertia(distance: str) -> Column:
        """The sum, or null where a part of it is null or it goes beyond 64 bits."""
        return F.when(F.count(distance) == F.count("*"), F.sum(F.col(distance).cast("decimal(38,0)")))

    sums = found.assigned.groupBy("cluster").agg(inertia("distance").alias("own"))
    both = sums.join(sums.agg(inertia("own").alias("total"))).join(digests, "cluster").select(
        "cluster", F.col("own").try_cast("bigint").alias("cluster_inertia"), F.col("total").try_cast("bigint").alias("inertia"), "centroid_sha256")
    return found.assigned.join(F.broadcast(both), "cluster").select(  # one row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where licenses are named word for word, and the labels of all notices found."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    named = F.filter("places", lambda p: p["template"].isin([phrase for _, phrase in licenses.PHRASES]))
    labels = [F.array_join(F.array_sort(F.array_distinct(places["label"])), ",") for places in (named, F.col("places"))]
    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(named["start"]).alias("first_word"), F.array_max(named["start"]).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
