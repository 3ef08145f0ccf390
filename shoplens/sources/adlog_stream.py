"""The ad-click topic as a stream of raw messages, and its replay as topic lines.

In production the topic is read with Spark's Kafka source; offsets are
tracked in the query's checkpoint and committed only when a micro-batch's
output is written, so a restart continues where the last batch ended.  The
same messages stored as Parquet (one row per message, the ``ad_log``
schema) stream through the file source, which keeps its own log of
consumed files in the checkpoint.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import schemas
from shoplens.session import is_dir


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of UTF-8 ad-click lines."""

    bootstrap_servers: str
    topic: str = "adslog"
    # With no offsets stored in the checkpoint, begin at the newest messages.
    starting_offsets: str = "latest"


def _from_kafka(spark: SparkSession, topic: KafkaTopic, max_offsets_per_trigger: int | None) -> DataFrame:
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", topic.bootstrap_servers)
        .option("subscribe", topic.topic)
        .option("startingOffsets", topic.starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a Parquet table, and of files added to it later, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_dir(spark, path):
        # A single table file: stream its folder, restricted to that file.
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def action_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The visit log as a stream, each row with a ``row_id`` of its own (its file and place there), as rows may repeat."""
    rows = table_stream(spark, path, schemas.VISIT_ACTION, max_files_per_trigger)
    return rows.select("*", F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias("row_id"))


def ad_log_stream(
    spark: SparkSession,
    source: "KafkaTopic | str",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Raw messages as a streaming frame: ``kafka_partition, kafka_offset, arrival_ts, value``.

    ``source`` is a :class:`KafkaTopic` or a path to Parquet message files;
    ``max_per_trigger`` caps offsets (Kafka) or files (Parquet) per batch.
    From Kafka, ``arrival_ts`` is the record timestamp: configure the topic
    with ``message.timestamp.type=LogAppendTime`` so it is the broker's
    arrival time, which the fraud job's 5-second batches are cut from.
    """
    if isinstance(source, KafkaTopic):
        return _from_kafka(spark, source, max_per_trigger)
    return table_stream(spark, source, schemas.AD_LOG, max_per_trigger)


def publish(lines: DataFrame, target: "KafkaTopic | str") -> None:
    """Write ``value`` lines to a Kafka topic, or into a folder as text files.

    The files hold one JSON object per line, so a line break inside a value stays part of it.
    """
    if isinstance(target, KafkaTopic):
        (
            lines.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .save()
        )
    else:
        lines.select("value").write.mode("append").json(target)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The ``value`` lines that :func:`publish` wrote into a folder."""
    return spark.read.schema("value string").json(folder)
