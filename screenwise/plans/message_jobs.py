"""Jobs over the stored screening topics: decoding, validation, repeats and senders.

The stored topic table has the columns a topic source yields; these jobs read it
as a batch. Streaming counterparts are in :mod:`screenwise.streaming`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.functions.messages import all_finite, payload_text, with_decoded
from screenwise.indicators import INDICATORS, SURVEY_KEY, risk_score, RISK_THRESHOLD
from screenwise.operators import topic_stats as ts
from screenwise.operators.survey import out_of_range
from screenwise.sources.tables import load_feature_spec, read_records, read_survey, table_path
from screenwise.sources.topics import TopicStore, read_topics

POSITION = ts.POSITION
TOPICS = ("screening_intake", "screening_backfill")


def topic_table_store(tables_dir: str) -> TopicStore:
    """The stored topic table as a read-only topic store."""
    return TopicStore.stored_table(table_path(tables_dir, "health_messages"))


def decoded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_decoded(read_records(spark, tables_dir), "msg_value")


def decode_message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded_records(spark, tables_dir)
    return d.select(*POSITION, *INDICATORS, all_finite([F.col(c) for c in INDICATORS]).alias("valid"))


def validate_message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_records(spark, tables_dir).select(*POSITION, "reason", "valid")


def message_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = decoded_records(spark, tables_dir).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
    per_topic = F.sum("records").over(Window.partitionBy("topic"))
    return counts.withColumn("share", F.col("records") / per_topic)


def read_topics_as_table(spark: SparkSession, tables_dir: str, topics: Sequence[str] = TOPICS) -> DataFrame:
    recs = read_topics(spark, topic_table_store(tables_dir), list(topics))
    return recs.select(*POSITION, payload_text(F.col("msg_value")).alias("value"))


def replay_from_offsets(
    records: DataFrame, topic: str, starts: Mapping[int, int]
) -> DataFrame:
    """Records of one topic at or after each partition's start offset (earliest
    for partitions not listed), exact repeats once."""
    rows = records.where(F.col("topic") == topic)
    if starts:
        # Plain comparisons, so the scan can skip row groups by their statistics.
        part, off = F.col("kafka_partition"), F.col("kafka_offset")
        keep = ~part.isin(*[int(p) for p in starts])
        for p, o in starts.items():
            keep = keep | ((part == int(p)) & (off >= int(o)))
        rows = rows.where(keep)
    return ts.records_once(rows).select(
        "kafka_partition", "kafka_offset", "msg_ts", payload_text(F.col("msg_value")).alias("value")
    )


def replay_topic_from_offsets(
    spark: SparkSession, tables_dir: str, topic: str = "screening_intake", starts: Mapping[int, int] | None = None
) -> DataFrame:
    starts = {0: 100, 1: 50, 3: 10} if starts is None else starts
    return replay_from_offsets(read_records(spark, tables_dir), topic, starts)


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.partition_offsets(read_records(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.late_records(read_records(spark, tables_dir))


def dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.dedupe_with_resends(read_records(spark, tables_dir))


def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.payload_sizes(read_records(spark, tables_dir))


def approx_distinct_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.distinct_payloads_per_day(read_records(spark, tables_dir))


def heavy_hitter_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.heavy_sites(read_records(spark, tables_dir))


def site_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    once = ts.records_once(decoded_records(spark, tables_dir).select(*POSITION, "msg_key", "valid"))
    return (
        once.groupBy("topic", ts.site(F.col("msg_key")).alias("site"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").cast("bigint").alias("valid"))
        .withColumn("valid_share", F.col("valid") / F.col("records"))
    )


def rule_prediction() -> "F.Column":
    return (risk_score() >= RISK_THRESHOLD).cast("float")


def predicted_positive_rate_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = decoded_records(spark, tables_dir).where("valid")
    scored = ts.records_once(valid.select(*POSITION, "msg_key", rule_prediction().alias("prediction")))
    return (
        scored.groupBy(ts.site(F.col("msg_key")).alias("site"))
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1).cast("bigint").alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("scored"))
    )


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and indicators of the records valid for scoring, exact repeats once.

    Payloads are decoded where they are read, so none is shuffled.
    """
    return ts.records_once(decoded_records(spark, tables_dir).where("valid").select(*POSITION, *INDICATORS))


def out_of_range_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_feature_spec(spark, tables_dir)
    valid = valid_messages(spark, tables_dir)
    entries = F.array(
        *[
            F.struct(
                F.lit(s.feature).alias("feature"),
                F.col(s.feature).alias("value"),
                out_of_range(F.col(s.feature).cast("double"), s.min_value, s.max_value).alias("bad"),
            )
            for s in spec
        ]
    )
    bad = F.filter(entries, lambda e: e["bad"])
    return valid.select(*POSITION, F.inline(bad)).select(*POSITION, "feature", F.col("value").cast("float"))


def decode_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = spark.read.parquet(table_path(tables_dir, "events")).select("event_id", "props")
    d = with_decoded(events, "props", ["k"])
    return d.select("event_id", "k", all_finite([F.col("k")]).alias("valid"))


def encode_rows_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey row's indicators as JSON text, and whether decoding gives them back."""
    from screenwise.functions.messages import computed_once, encode_json, float_schema

    survey = read_survey(spark, tables_dir)
    encoded = survey.select(SURVEY_KEY, *INDICATORS, encode_json(INDICATORS).alias("json"))
    encoded = computed_once(encoded, "_back", F.from_json(F.col("json"), float_schema()))
    checks = [F.col("_back")[c].eqNullSafe(F.col(c).cast("float")) for c in INDICATORS]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return encoded.select(SURVEY_KEY, "json", ok.alias("roundtrip_ok"))
