"""Ingest of the raw ad-click topic into a typed click table and a quarantine table.

Two independent streaming queries read the topic, each with its own
checkpoint and consumer position, and write Parquet through Spark's file
sink.  The file sink records every committed micro-batch in its own log,
so after a restart a batch is neither lost nor written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shoplens import schemas
from shoplens.operators import ads

CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "ts", "day", "area", "city", "user_id", "ads_id"]
CLICK_SCHEMA = StructType([f for f in schemas.AD_CLICK.fields if f.name in CLICK_COLUMNS])
REJECT_SCHEMA = StructType([
    schemas.AD_LOG["kafka_partition"], schemas.AD_LOG["kafka_offset"], schemas.AD_LOG["value"],
    StructField("reason", StringType(), True),
])


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool,
               processing_time: str, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


@dataclass
class AdLogIngest:
    """Click, reject and raw-copy tables of one ingest under ``root``."""

    spark: SparkSession
    root: str

    @property
    def clicks_path(self) -> str:
        return f"{self.root.rstrip('/')}/clicks"

    @property
    def rejects_path(self) -> str:
        return f"{self.root.rstrip('/')}/rejects"

    @property
    def messages_path(self) -> str:
        return f"{self.root.rstrip('/')}/messages"

    def start_clicks(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
        """Valid messages as typed clicks, appended to a click table partitioned by day."""
        clicks = ads.valid_clicks(raw).select(*CLICK_COLUMNS)
        return _file_sink(clicks, self.clicks_path, f"{self.root}/checkpoint-clicks",
                          available_now, processing_time, ["day"])

    def start_rejects(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
        """Malformed messages with partition, offset, raw value and reason."""
        return _file_sink(ads.ad_log_rejects(raw), self.rejects_path, f"{self.root}/checkpoint-rejects",
                          available_now, processing_time)

    def start_messages(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
        """Every message unchanged (partition, offset, arrival time, value)."""
        return _file_sink(raw.select("kafka_partition", "kafka_offset", "arrival_ts", "value"),
                          self.messages_path, f"{self.root}/checkpoint-messages", available_now, processing_time)

    def clicks(self) -> DataFrame:
        return self.spark.read.schema(CLICK_SCHEMA).parquet(self.clicks_path).select(*CLICK_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.rejects_path)

    def messages(self) -> DataFrame:
        return self.spark.read.schema(schemas.AD_LOG).parquet(self.messages_path)
