"""Mend quarantined messages whose meaning is clear, publish them again and score them.

A stream follows the quarantine topic. What can be mended goes back to the topic that it came
from, as a valid message whose headers name its original position; the quarantine keeps all
records. Each batch is committed under its id, and positions already handled are kept in the
stream's state, so running the job again publishes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.mending import mended_numbers
from screenwise.functions.messages import encode_message_value
from screenwise.indicators import INDICATORS
from screenwise.plans.message_jobs import topic_table_store
from screenwise.sources.tables import new_run_dir
from screenwise.sources.topics import TopicStore, as_messages, header, position_headers, publish_batch, read_topic_stream, read_topics
from screenwise.streaming.jobs import OUT_TOPIC, QUARANTINE_TOPIC, score_topics
from screenwise.streaming.scoring import POSITION, await_all, read_quarantine, read_scored


def _original_position() -> list:
    return [
        header("source_topic").alias("topic"),
        header("source_partition").cast("int").alias("kafka_partition"),
        header("source_offset").cast("bigint").alias("kafka_offset"),
    ]


def publish_mended(spark: SparkSession, store: TopicStore, quarantine_topic: str, intake: TopicStore, checkpoint: str) -> None:
    """Publish all mended records that the quarantine topic holds and that were not published before.

    They go to the ``intake`` store, each to its own topic.
    """
    records = read_topic_stream(spark, store, [quarantine_topic]).select(*_original_position(), "msg_key", "msg_value")
    numbers = records.dropDuplicates(POSITION).withColumn("_numbers", mended_numbers(F.col("msg_value"))).where("_numbers is not null")
    mended = numbers.select(*POSITION, "msg_key", *[F.col("_numbers")[i].alias(name) for i, name in enumerate(INDICATORS)])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for (topic,) in batch.select("topic").distinct().collect():  # names of topics only
            own = batch.where(F.col("topic") == topic)
            messages = as_messages(own, topic, encode_message_value(INDICATORS), key=F.col("msg_key"), headers=position_headers())
            publish_batch(messages, intake, topic, batch_id)
        batch.unpersist()

    writer = mended.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    await_all([writer.trigger(availableNow=True).start()])


def mend_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined record once, with its reason, whether it was mended, and its prediction if so."""
    run_dir = new_run_dir(spark, "mend-quarantine")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, on_invalid="quarantine")
    quarantined = read_quarantine(spark, sink, QUARANTINE_TOPIC).groupBy(*POSITION).agg(F.any_value("reason").alias("reason"))

    intake = TopicStore.directory(os.path.join(run_dir, "intake"))
    publish_mended(spark, sink, QUARANTINE_TOPIC, intake, os.path.join(run_dir, "checkpoints", "mended"))
    topics = [r.topic for r in quarantined.select("topic").distinct().collect()]
    if not topics:
        return quarantined.select("*", F.lit(False).alias("mended"), F.lit(None).cast("float").alias("prediction"))
    rescored = score_topics(spark, intake, os.path.join(run_dir, "mended"), topics, model_path=os.path.join(run_dir, "model"))

    # A score names the position of the message published again, and that message names the original one.
    again = read_topics(spark, intake, topics).select(
        F.struct(*POSITION).alias("_again"), F.struct(*_original_position()).alias("_original")
    )
    scores = read_scored(spark, rescored, OUT_TOPIC).select(F.struct(*POSITION).alias("_again"), "prediction")
    mended = again.join(scores, "_again", "left").select("_original.*", F.lit(True).alias("mended"), "prediction")
    return quarantined.join(mended, POSITION, "left").select(
        *POSITION, "reason", F.coalesce("mended", F.lit(False)).alias("mended"), "prediction"
    )
