"""Score a stream with whichever model is in service, and change that model while it runs.

A model is saved in a folder of its own. Only then is it entered in the register, a small table
that is appended to in one commit, so a stream sees the old model or the new one and never half
of one. The scoring stream looks at the register before each batch and loads a model when it
has changed. Every scored message names its model in a header.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwise.functions.messages import with_decoded
from screenwise.plans.scoring import load_model, save_model
from screenwise.sources.topics import HEADER_TYPE, TopicStore, header, publish_batch, read_topic_stream, read_topics, stream_to_topic
from screenwise.streaming.scoring import quarantine_messages, scored_messages

REGISTER_SCHEMA = "version bigint, name string, path string"


def put_in_service(spark: SparkSession, model: PipelineModel, name: str, folder: str) -> None:
    """Save a model under ``folder`` and make it the one that scores from the next batch on."""
    path = os.path.join(folder, "models", f"{name}-{uuid.uuid4().hex[:12]}")
    save_model(model, path)
    current = model_in_service(spark, folder)
    entry = (current.version + 1 if current else 1, name, path)
    spark.createDataFrame([entry], REGISTER_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "register"))


def model_in_service(spark: SparkSession, folder: str) -> Row | None:
    """The register's entry (version, name, path) of the current model; None before the first one."""
    try:
        register = spark.read.schema(REGISTER_SCHEMA).parquet(os.path.join(folder, "register"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return register.orderBy(F.desc("version")).first()


def start_scoring_in_service(
    spark: SparkSession,
    source: TopicStore,
    folder: str,
    sink: TopicStore,
    out_topic: str,
    quarantine_topic: str,
    checkpoint_dir: str,
    topics: Sequence[str] | None = None,
    until_caught_up: bool = False,
) -> list[StreamingQuery]:
    """Start scoring with the model in service, and a second query that sets invalid records aside.

    A batch that is repeated after a failure replaces its earlier output, scored by the
    model in service at that time.
    """
    if model_in_service(spark, folder) is None:
        raise ValueError(f"no model is in service in {folder}")
    decoded = with_decoded(read_topic_stream(spark, source, topics), "msg_value")
    loaded: dict[str, PipelineModel] = {}

    def deliver(batch: DataFrame, batch_id: int) -> None:
        current = model_in_service(spark, folder)
        if current.path not in loaded:
            loaded.clear()
            loaded[current.path] = load_model(current.path)
        named = F.array(F.struct(F.lit("model").alias("key"), F.lit(current.name).cast("binary").alias("value")))
        scored = scored_messages(batch, loaded[current.path], out_topic)
        publish_batch(scored.withColumn("headers", F.concat("headers", named).cast(HEADER_TYPE)), sink, out_topic, batch_id)

    writer = decoded.where("valid").writeStream.foreachBatch(deliver).option("checkpointLocation", os.path.join(checkpoint_dir, "scored"))
    scoring = (writer.trigger(availableNow=True) if until_caught_up else writer).start()
    bad = quarantine_messages(decoded.where("not valid"), quarantine_topic)
    return [scoring, stream_to_topic(bad, sink, quarantine_topic, os.path.join(checkpoint_dir, "quarantine"), until_caught_up)]


def read_scored_with_model(spark: SparkSession, store: TopicStore, topic: str) -> DataFrame:
    """Scored messages read back: source position, the name of the model, and its prediction."""
    return read_topics(spark, store, [topic]).select(
        header("source_topic").alias("topic"),
        header("source_partition").cast("int").alias("kafka_partition"),
        header("source_offset").cast("bigint").alias("kafka_offset"),
        header("model").alias("model"),
        F.from_json(F.col("msg_value").cast("string"), "prediction float")["prediction"].alias("prediction"),
    )
