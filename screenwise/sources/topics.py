"""Topics as Spark sources and sinks: Kafka, or a directory of record files.

Both forms yield the same record columns as the stored topic table:
``topic, kafka_partition, kafka_offset, msg_ts, msg_key, msg_value`` (plus
``headers`` for records written by this library). The Kafka form uses Spark's
``kafka`` source and sink and needs the Kafka connector on the classpath; the
directory form uses the parquet file source and sink, so it runs anywhere and is
the form used for local runs and tests.

A directory topic written by a streaming query is read through the stream's sink
log (``_spark_metadata``), so rows added by batch writes would be invisible;
batch publishing therefore refuses such a directory.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.sources.tables import RECORD_SCHEMA

HEADER_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

# Record files of a directory topic: the stored-topic columns plus headers.
TOPIC_FILE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("headers", HEADER_TYPE)])

_POSITION = ["topic", "kafka_partition", "kafka_offset"]


@dataclass(frozen=True)
class TopicStore:
    """Where topics live: ``kafka`` with ``bootstrap_servers``, or ``directory`` at ``path``.

    A directory store keeps each topic in its own sub-folder ``<path>/<topic>``;
    a store may instead name one ``table`` path holding records of many topics,
    such as an exported topic table.
    """

    kind: str
    path: str | None = None
    table: str | None = None
    bootstrap_servers: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, **options: str) -> "TopicStore":
        return TopicStore("kafka", bootstrap_servers=bootstrap_servers, options=dict(options))

    @staticmethod
    def directory(path: str) -> "TopicStore":
        return TopicStore("directory", path=path)

    @staticmethod
    def stored_table(path: str) -> "TopicStore":
        return TopicStore("directory", table=path)

    def topic_path(self, topic: str) -> str:
        if self.path is None:
            raise ValueError("this store is a single stored table; it has no per-topic folders")
        return os.path.join(self.path, topic)


def _from_kafka(df: DataFrame) -> DataFrame:
    cols = [
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    ]
    if "headers" in df.columns:
        cols.append(F.col("headers"))
    else:
        cols.append(F.lit(None).cast(HEADER_TYPE).alias("headers"))
    return df.select(*cols)


def _kafka_reader(reader, store: TopicStore, topics: Sequence[str], starting: str | None):
    r = reader.format("kafka").option("kafka.bootstrap.servers", store.bootstrap_servers)
    r = r.option("subscribe", ",".join(topics)).option("includeHeaders", "true")
    if starting is not None:
        r = r.option("startingOffsets", starting)
    for k, v in store.options.items():
        r = r.option(k, v)
    return r


def _directory_paths(store: TopicStore, topics: Sequence[str] | None) -> list[str]:
    if store.table is not None:
        return [store.table]
    if not topics:
        raise ValueError("name the topics to read from a directory store")
    return [store.topic_path(t) for t in topics]


def _with_headers(df: DataFrame) -> DataFrame:
    if "headers" not in df.columns:
        df = df.withColumn("headers", F.lit(None).cast(HEADER_TYPE))
    return df.select(*[f.name for f in TOPIC_FILE_SCHEMA.fields])


def read_topics(spark: SparkSession, store: TopicStore, topics: Sequence[str] | None = None) -> DataFrame:
    """All stored records of the listed topics (all topics of a table store when
    none are listed), from the earliest offset, as a batch. No offsets are
    committed. Unknown topics contribute no rows."""
    if store.kind == "kafka":
        if not topics:
            raise ValueError("name the topics to read from Kafka")
        reader = _kafka_reader(spark.read, store, topics, "earliest").option("endingOffsets", "latest")
        return _from_kafka(reader.load())
    paths = [p for p in _directory_paths(store, topics) if store.table is not None or _exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], TOPIC_FILE_SCHEMA)
    parts = [_with_headers(_files(spark.read, spark, p).parquet(p)) for p in paths]
    df = reduce(DataFrame.unionByName, parts)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def _files(reader, spark: SparkSession, path: str):
    """A reader of record files. Batches committed under an id lie in folders of their own.

    Topics written by this library have headers; a stored table may not. A topic
    without files yet is read as one written by this library.
    """
    try:
        headers = "headers" in spark.read.option("recursiveFileLookup", True).parquet(path).columns
    except AnalysisException:
        headers = True
    return reader.schema(TOPIC_FILE_SCHEMA if headers else RECORD_SCHEMA).option("recursiveFileLookup", True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_topic_stream(
    spark: SparkSession,
    store: TopicStore,
    topics: Sequence[str] | None = None,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Records of the listed topics as a stream from the earliest offset.

    ``earliest`` applies to a query's first start only; a restarted query
    resumes from its checkpoint. ``max_per_trigger`` caps offsets (Kafka) or
    files (directory) per micro-batch. ``min_partitions`` is Kafka's option of
    that name; a folder's files are split as in any scan.
    """
    if store.kind == "kafka":
        if not topics:
            raise ValueError("name the topics to read from Kafka")
        reader = _kafka_reader(spark.readStream, store, topics, "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return _from_kafka(reader.load())
    streams = [_follow_folder(spark, path, max_per_trigger) for path in _directory_paths(store, topics)]
    df = reduce(DataFrame.unionByName, streams)
    return df.where(F.col("topic").isin(*topics)) if (topics and store.table is not None) else df


def _follow_folder(spark: SparkSession, path: str, max_per_trigger: int | None) -> DataFrame:
    """The record files of one folder as a stream; a topic that has no folder yet gets one."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if not _exists(spark, path):
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    reader = _files(spark.readStream, spark, path)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if _is_file(spark, path):
        # A single stored file: follow its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path)).option("recursiveFileLookup", False)
        path = os.path.dirname(path)
    return _with_headers(reader.parquet(path))


def position_headers(prefix: str = "") -> Column:
    """Headers carrying a record's source topic, partition and offset."""
    return F.array(
        F.struct(F.lit("source_topic").alias("key"), F.col(prefix + "topic").cast("binary").alias("value")),
        F.struct(
            F.lit("source_partition").alias("key"),
            F.col(prefix + "kafka_partition").cast("string").cast("binary").alias("value"),
        ),
        F.struct(
            F.lit("source_offset").alias("key"),
            F.col(prefix + "kafka_offset").cast("string").cast("binary").alias("value"),
        ),
    )


def header(name: str) -> Column:
    """Value of the first header called ``name``, as text."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.element_at(found, 1)["value"].cast("string")


def as_messages(df: DataFrame, topic: str, value: Column, key: Column | None = None, headers: Column | None = None) -> DataFrame:
    """Rows as outgoing records of one topic (positions are assigned on delivery)."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("timestamp_ntz").alias("msg_ts"),
        (key if key is not None else F.lit(None).cast("binary")).alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        (headers if headers is not None else F.lit(None).cast(HEADER_TYPE)).alias("headers"),
    )


def publish(messages: DataFrame, store: TopicStore, topic: str) -> None:
    """Write records to a topic as one batch job that finishes or fails as a whole.

    For a directory topic, each task writes its records to one file that is
    committed atomically with the job; a folder already holding a streaming
    sink log is refused.
    """
    if store.kind == "kafka":
        out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "headers")
        w = out.write.format("kafka").option("kafka.bootstrap.servers", store.bootstrap_servers).option("topic", topic)
        for k, v in store.options.items():
            w = w.option(k, v)
        w.save()
        return
    path = store.topic_path(topic)
    spark = messages.sparkSession
    if _exists(spark, os.path.join(path, "_spark_metadata")):
        raise ValueError(f"topic folder {path} is written by a streaming query; publish to it with a stream")
    # Offsets continue after the greatest offset already in the topic, so they
    # rise across publishes within every partition, as a broker assigns them.
    start = 0
    if _exists(spark, path):
        last = spark.read.option("recursiveFileLookup", True).schema(TOPIC_FILE_SCHEMA).parquet(path).agg(F.max("kafka_offset")).first()[0]
        start = 0 if last is None else int(last) + 1
    with_positions = messages.withColumn("kafka_partition", F.spark_partition_id()).withColumn(
        "kafka_offset",
        F.lit(start).cast("bigint")
        + F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("bigint"), 33),
    )
    _with_headers(with_positions).write.mode("append").parquet(path)


def publish_batch(messages: DataFrame, store: TopicStore, topic: str, batch_id: int) -> None:
    """Commit one batch of a stream to a directory topic under its id.

    A batch that is repeated after a failure takes the place of its earlier attempt, so
    every record is in the topic once. Offsets rise from batch to batch. Kafka has no
    such replacement: there a repeated batch adds records, which carry their source
    position for readers to tell them apart.
    """
    if store.kind == "kafka":
        publish(messages, store, topic)
        return
    within = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    placed = messages.withColumn("kafka_partition", F.spark_partition_id()).withColumn(
        "kafka_offset", F.lit(batch_id << 33).cast("bigint") + within
    )
    _with_headers(placed).write.mode("overwrite").parquet(os.path.join(store.topic_path(topic), f"batch-{batch_id:012d}"))


def stream_to_topic(messages: DataFrame, store: TopicStore, topic: str, checkpoint: str, trigger_once: bool = True):
    """Start a streaming query appending records to a topic; returns the query.

    Progress is kept in ``checkpoint``; a restart with the same folder resumes
    after the last committed micro-batch.
    """
    if store.kind == "kafka":
        out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "headers")
        w = (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", store.bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    else:
        w = (
            _with_headers(messages)
            .writeStream.format("parquet")
            .option("path", store.topic_path(topic))
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()
