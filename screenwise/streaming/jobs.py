"""Streaming jobs over the stored topics: scoring, quarantine, restarts, stateful counts.

Each job runs its streaming queries until all available input is handled
(``availableNow``), then returns the delivered output read back as a batch
DataFrame. Checkpoints and output topics go to a fresh run folder under the
session's checkpoint root.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from screenwise.functions.messages import float_schema, with_decoded
from screenwise.indicators import INDICATORS, RAW_LABEL
from screenwise.operators import topic_stats as ts
from screenwise.operators.split import with_occurrence_key
from screenwise.plans.message_jobs import TOPICS, rule_prediction, topic_table_store
from screenwise.plans.scoring import load_model, rule_model, save_model, score
from screenwise.sources.tables import new_run_dir, read_records
from screenwise.sources.topics import TopicStore, as_messages, publish, publish_batch, read_topic_stream, read_topics
from screenwise.streaming.scoring import await_all, read_quarantine, read_scored, scored_messages, start_scoring

OUT_TOPIC = "screening_scored"
QUARANTINE_TOPIC = "screening_quarantine"


def _saved_rule(spark: SparkSession, run_dir: str):
    """Save the fixed rule as the model and load it once, as a scoring job does."""
    path = os.path.join(run_dir, "model")
    save_model(rule_model(), path)
    return load_model(path)


def score_topics(
    spark: SparkSession,
    source: TopicStore,
    run_dir: str,
    topics: Sequence[str] | None = None,
    on_invalid: str = "quarantine",
    model_path: str | None = None,
) -> TopicStore:
    """Score the topics with a saved model (the fixed rule if none is given) and
    return the store holding the scored and quarantine topics."""
    model = load_model(model_path) if model_path else _saved_rule(spark, run_dir)
    sink = TopicStore.directory(os.path.join(run_dir, "topics"))
    queries = start_scoring(
        spark,
        source,
        model,
        sink,
        OUT_TOPIC,
        os.path.join(run_dir, "checkpoints"),
        topics=topics,
        on_invalid=on_invalid,
        quarantine_topic=QUARANTINE_TOPIC,
    )
    await_all(queries)
    return sink


def score_message_stream(
    spark: SparkSession, tables_dir: str, on_invalid: str = "fail", topics: Sequence[str] | None = None
) -> DataFrame:
    """Scored rows of the topic stream: position, indicators and prediction.

    Every stored topic is read unless ``topics`` lists some.
    With ``on_invalid="fail"`` an invalid record stops the query with an error;
    with ``"quarantine"`` invalid records go to the quarantine topic instead.
    """
    run_dir = new_run_dir(spark, "score-stream")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, topics, on_invalid)
    return read_scored(spark, sink, OUT_TOPIC)


def score_message_stream_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_message_stream(spark, tables_dir, on_invalid="quarantine")


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records set aside by the scoring stream, with payload text and reason."""
    run_dir = new_run_dir(spark, "quarantine")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, on_invalid="quarantine")
    return read_quarantine(spark, sink, QUARANTINE_TOPIC)


def stream_score_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final totals per topic and outcome ('scored_1', 'scored_0' or the reason)."""
    run_dir = new_run_dir(spark, "score-quarantine")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, on_invalid="quarantine")
    scored = read_scored(spark, sink, OUT_TOPIC).select(
        "topic", F.concat(F.lit("scored_"), F.col("prediction").cast("int").cast("string")).alias("outcome")
    )
    bad = read_quarantine(spark, sink, QUARANTINE_TOPIC).select("topic", F.col("reason").alias("outcome"))
    return scored.unionByName(bad).groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records"))


def score_stream_multiple_topics(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Records per source topic and prediction from one stream over several topics."""
    run_dir = new_run_dir(spark, "multi-topic")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, list(topics), "quarantine")
    return read_scored(spark, sink, OUT_TOPIC).groupBy("topic", "prediction").agg(F.count(F.lit(1)).alias("records"))


def stream_equals_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream and batch predictions side by side per record position and copy."""
    run_dir = new_run_dir(spark, "stream-batch")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, on_invalid="quarantine")
    stream = read_scored(spark, sink, OUT_TOPIC).select(
        "topic", "kafka_partition", "kafka_offset", F.col("prediction").alias("stream_prediction")
    )
    model = load_model(os.path.join(run_dir, "model"))
    decoded = with_decoded(read_records(spark, tables_dir), "msg_value").where("valid")
    batch = score(model, decoded.select("topic", "kafka_partition", "kafka_offset", *INDICATORS), "float").select(
        "topic", "kafka_partition", "kafka_offset", F.col("prediction").alias("batch_prediction")
    )
    pos = ["topic", "kafka_partition", "kafka_offset"]
    s = with_occurrence_key(stream, "copy")
    b = with_occurrence_key(batch, "copy")
    joined = s.join(b, [*pos, "copy"], "full")
    return joined.select(
        *pos,
        F.col("copy").cast("int").alias("copy"),
        "stream_prediction",
        "batch_prediction",
        F.coalesce(F.col("stream_prediction") == F.col("batch_prediction"), F.lit(False)).alias("same"),
    )


def health_view_rule_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the health view as JSON messages keyed by row id to a directory
    topic, score it as a stream with a checkpoint, and read the scores back."""
    from screenwise.functions.messages import encode_message_value
    from screenwise.plans.health_view import read_health_view

    run_dir = new_run_dir(spark, "health-view-stream")
    store = TopicStore.directory(os.path.join(run_dir, "topics"))
    view = read_health_view(spark, tables_dir)
    msgs = as_messages(
        view, "health_view", encode_message_value(INDICATORS), key=F.col("row_id").cast("string").cast("binary")
    )
    publish(msgs, store, "health_view")
    sink = score_topics(spark, store, run_dir, ["health_view"], "fail")
    # Scored messages keep the key of their source record.
    prediction = F.from_json(F.col("msg_value").cast("string"), "prediction float").getField("prediction")
    return read_topics(spark, sink, [OUT_TOPIC]).select(F.col("msg_key").cast("string").cast("bigint").alias("row_id"), prediction.alias("prediction"))


def publish_online_set(online: DataFrame, store: TopicStore, topic: str) -> DataFrame:
    """Publish rows as keyless JSON messages of the indicators and read the topic back."""
    from screenwise.functions.messages import encode_message_value

    publish(as_messages(online, topic, encode_message_value(INDICATORS)), store, topic)
    return read_topics(online.sparkSession, store, [topic]).select(
        "topic", F.col("msg_value").cast("string").alias("value")
    )


def publish_records_to_topic(spark: SparkSession, tables_dir: str, topic: str = "health_online") -> DataFrame:
    from screenwise.plans import survey_jobs as sj
    from screenwise.sources.tables import read_csv_table, SURVEY_SCHEMA
    from pyspark.sql import types as T

    run_dir = new_run_dir(spark, "publish")
    sj.prepare_sets(sj.read_survey(spark, tables_dir), run_dir).collect()
    schema = T.StructType([f for f in SURVEY_SCHEMA.fields if f.name in INDICATORS])
    online = read_csv_table(spark, os.path.join(run_dir, "online"), schema)
    return publish_online_set(online, TopicStore.directory(os.path.join(run_dir, "topics")), topic)


def run_prepare_select_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the sets, select and save a model, publish the online set, score it
    as a stream with the saved model and read the scored topic back."""
    from pyspark.sql import types as T

    from screenwise.plans import survey_jobs as sj
    from screenwise.plans.model_jobs import select_best_model
    from screenwise.sources.tables import SURVEY_SCHEMA, read_csv_table

    run_dir = new_run_dir(spark, "prepare-select-score")
    sj.prepare_sets(sj.read_survey(spark, tables_dir), run_dir).collect()
    feats = [f for f in SURVEY_SCHEMA.fields if f.name in INDICATORS]
    offline = read_csv_table(spark, os.path.join(run_dir, "offline"), T.StructType([T.StructField("DiabetesBinary", T.DoubleType())] + feats))
    model_path = os.path.join(run_dir, "model")
    select_best_model(offline, model_path).collect()
    online = read_csv_table(spark, os.path.join(run_dir, "online"), T.StructType(feats))
    store = TopicStore.directory(os.path.join(run_dir, "topics"))
    publish(as_messages(online, "health_online", _encode()), store, "health_online")
    sink = score_topics(spark, store, run_dir, ["health_online"], "quarantine", model_path=model_path)
    return read_scored(spark, sink, OUT_TOPIC).select(*INDICATORS, "prediction")


def _encode():
    from screenwise.functions.messages import encode_message_value

    return encode_message_value(INDICATORS)


# ---------------------------------------------------------------- stateful streams


def hourly_site_volume(
    spark: SparkSession, source: TopicStore, run_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Records and valid records per (hour, site), updated as late records arrive.

    Copies of a record are dropped by position, however late they come; counts
    are kept in checkpointed aggregation state and each micro-batch appends its
    updated groups to a table; the latest update of each group is the answer.
    """
    records = read_topic_stream(spark, source, topics)
    decoded = with_decoded(records, "msg_value")
    once = decoded.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    counts = once.groupBy(
        F.window("msg_ts", "1 hour").alias("w"), ts.site(F.col("msg_key")).alias("site")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").cast("bigint").alias("valid"))
    updates = os.path.join(run_dir, "hourly_updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("hour"), "site", "records", "valid", F.lit(batch_id).alias("batch_id")
        ).write.mode("append").parquet(updates)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoints", "hourly"))
        .trigger(availableNow=True)
        .start()
    )
    await_all([q])
    latest = spark.read.parquet(updates).groupBy("hour", "site").agg(
        F.max_by(F.struct("records", "valid"), "batch_id").alias("_last")
    )
    return latest.select("hour", "site", "_last.records", "_last.valid")


def hourly_site_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "hourly-sites")
    return hourly_site_volume(spark, topic_table_store(tables_dir), run_dir)


def dedupe_positions_stream(
    spark: SparkSession, source: TopicStore, run_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """First arrival of every record position, however late its copies come.

    The set of positions seen is streaming state in the checkpoint.
    """
    records = read_topic_stream(spark, source, topics)
    decoded = with_decoded(records, "msg_value")
    firsts = decoded.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
        "topic", "kafka_partition", "kafka_offset", "msg_ts", "valid"
    )
    out = os.path.join(run_dir, "positions")
    q = (
        firsts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoints", "positions"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    await_all([q])
    return spark.read.parquet(out)


def stream_dedupe_topic_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "dedupe-stream")
    return dedupe_positions_stream(spark, topic_table_store(tables_dir), run_dir)


# ---------------------------------------------------------------- delivery guarantees


def dedupe_scored(scored: DataFrame) -> DataFrame:
    """One scored message per source position, with the number of copies seen.

    At-least-once delivery (a redelivered input record, a replayed micro-batch
    on a Kafka sink) leaves copies of a scored message in the output topic; they
    carry the same source position, so one grouping keeps one of each.
    """
    pos = ["topic", "kafka_partition", "kafka_offset"]
    values = [c for c in scored.columns if c not in pos]
    return scored.groupBy(*pos).agg(
        *[F.any_value(c).alias(c) for c in values], F.count(F.lit(1)).alias("copies")
    )


def deduplicate_scored_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the stored topics, read the output topic back and remove duplicate
    scored messages (copies of a record at one position are scored each time)."""
    run_dir = new_run_dir(spark, "dedupe-scored")
    sink = score_topics(spark, topic_table_store(tables_dir), run_dir, on_invalid="quarantine")
    return dedupe_scored(read_scored(spark, sink, OUT_TOPIC))


def exactly_once_scoring(
    spark: SparkSession,
    source: TopicStore,
    run_dir: str,
    topics: Sequence[str] | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score each record position exactly once across failures and restarts.

    Positions already delivered are kept in checkpointed streaming state, so a
    record delivered again (however late) is not scored twice. Each micro-batch is
    committed to the output topic under its id, so a batch that is re-run after a
    failure replaces its earlier output instead of adding to it. Returns the
    messages of the output topic.
    """
    model = load_model(model_path) if model_path else _saved_rule(spark, run_dir)
    fresh = read_topic_stream(spark, source, topics).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    decoded = with_decoded(fresh, "msg_value").where("valid")
    sink = TopicStore.directory(os.path.join(run_dir, "topics"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, sink, OUT_TOPIC, batch_id)

    q = (
        scored_messages(decoded, model, OUT_TOPIC)
        .writeStream.outputMode("append")
        .foreachBatch(deliver)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoints", "exactly-once"))
        .trigger(availableNow=True)
        .start()
    )
    await_all([q])
    return read_scored(spark, sink, OUT_TOPIC)


def exactly_once_topic_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output topic after every stored record was delivered to it exactly once."""
    return exactly_once_scoring(spark, topic_table_store(tables_dir), new_run_dir(spark, "exactly-once"))


# ---------------------------------------------------------------- following results


def results_topic(topic: str) -> str:
    """The topic that the scores of an input topic go to."""
    return f"{topic}_results"


def score_each_topic(spark: SparkSession, source: TopicStore, run_dir: str, topics: Sequence[str]) -> TopicStore:
    """Score every topic by a stream of its own into its own results topic."""
    model = _saved_rule(spark, run_dir)
    sink = TopicStore.directory(os.path.join(run_dir, "topics"))
    for topic in topics:
        checkpoint = os.path.join(run_dir, "checkpoints", topic)
        await_all(start_scoring(spark, source, model, sink, results_topic(topic), checkpoint, [topic], "quarantine"))
    return sink


def start_following(
    spark: SparkSession, store: TopicStore, topics: Sequence[str], out: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Follow several results topics as one stream, from their start, into a table at ``out``.

    A topic may be empty or not there yet. With ``until_caught_up`` the stream stops once
    it has handled all messages; started again with the same checkpoint it goes on from there.
    """
    schema = float_schema([*INDICATORS, "prediction"])
    messages = read_topic_stream(spark, store, topics).select("topic", F.from_json(F.col("msg_value").cast("string"), schema).alias("m"))
    writer = messages.select("topic", "m.*").writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if until_caught_up else writer).start()


def follow_result_topics(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Every live prediction in one place: each stored topic is scored by its own stream,
    and one further stream follows the results topics (all of them unless some are listed)."""
    run_dir = new_run_dir(spark, "follow-results")
    stored = [r.topic for r in read_records(spark, tables_dir).select("topic").distinct().orderBy("topic").collect()]
    store = score_each_topic(spark, topic_table_store(tables_dir), run_dir, stored)
    followed = list(topics) if topics else [results_topic(t) for t in stored]
    out = os.path.join(run_dir, "followed")
    if followed:
        await_all([start_following(spark, store, followed, out, os.path.join(run_dir, "checkpoints", "followed"))])
    schema = T.StructType([T.StructField("topic", T.StringType()), *float_schema([*INDICATORS, "prediction"])])
    return spark.read.schema(schema).parquet(out) if followed else spark.createDataFrame([], schema)
