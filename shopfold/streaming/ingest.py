"""Landing the message stream into date-partitioned lakes with Structured Streaming.

One subscription feeds two queries (clicks and support), each with its own
checkpoint. The file sink commits each micro-batch through its metadata log,
so a run that stops and restarts on the same checkpoint lands every record
exactly once. The stream is stateless: no watermark and no shuffle; a late
record lands in the partition of its event date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopfold import config
from shopfold.schemas import MESSAGES
from shopfold.sources.lake import PARTITIONS, with_date_parts
from shopfold.sources.messages import decode_clicks, decode_support, route_topics

KEEP: tuple[str, ...] = ()


@dataclass(frozen=True)
class BrokerSource:
    """A Kafka subscription (needs the Kafka connector on the classpath)."""

    servers: str
    topics: tuple[str, ...] = config.CLICK_TOPICS + (config.SUPPORT_TOPIC,)
    max_offsets_per_trigger: int | None = None


@dataclass(frozen=True)
class FileSource:
    """A folder of Parquet files with the broker's record columns, read as a stream."""

    path: str
    max_files_per_trigger: int | None = None


def read_topics(spark: SparkSession, source) -> DataFrame:
    """The record stream from the earliest offset; lost offsets do not stop it."""
    if isinstance(source, BrokerSource):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", ",".join(source.topics))
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
        )
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGES)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(source.path)


def click_branch(messages: DataFrame, topics=config.CLICK_TOPICS) -> DataFrame:
    routed = route_topics(messages, {"click": tuple(topics)})
    return with_date_parts(decode_clicks(routed, keep=KEEP))


def support_branch(messages: DataFrame, topics=(config.SUPPORT_TOPIC,)) -> DataFrame:
    routed = route_topics(messages, {"support": tuple(topics)})
    return with_date_parts(decode_support(routed, keep=KEEP))


def land_stream(stream: DataFrame, root: str, checkpoint: str, name: str | None = None,
                available_now: bool = True, processing_time: str | None = None,
                single_batch: bool = False) -> StreamingQuery:
    """Appends a decoded stream to a Parquet lake partitioned by year, month and day.

    Triggers: everything available (default), one micro-batch (``single_batch``),
    or a fixed ``processing_time`` interval for a long-running query.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITIONS)
    )
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif single_batch:
        writer = writer.trigger(once=True)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(
    spark: SparkSession,
    source,
    click_root: str,
    support_root: str,
    checkpoint_root: str,
    click_topics=config.CLICK_TOPICS,
    support_topics=(config.SUPPORT_TOPIC,),
    wait: bool = True,
) -> list[StreamingQuery]:
    """Starts the click and support landing queries; with ``wait`` (and a bounded
    trigger) returns once both have consumed everything available."""
    messages = read_topics(spark, source)
    queries = [
        land_stream(click_branch(messages, click_topics), click_root, f"{checkpoint_root}/clicks"),
        land_stream(support_branch(messages, support_topics), support_root, f"{checkpoint_root}/support"),
    ]
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def ingest_one(spark: SparkSession, source, kind: str, root: str, checkpoint: str,
               topics=None, single_batch: bool = False) -> StreamingQuery:
    """Lands one branch (``click`` or ``support``) and waits for a bounded run to finish:
    everything available, or one micro-batch with ``single_batch``."""
    messages = read_topics(spark, source)
    if kind == "click":
        stream = click_branch(messages, topics or config.CLICK_TOPICS)
    elif kind == "support":
        stream = support_branch(messages, topics or (config.SUPPORT_TOPIC,))
    else:
        raise ValueError(f"unknown branch {kind!r}")
    q = land_stream(stream, root, checkpoint, single_batch=single_batch)
    q.awaitTermination()
    return q
