"""Statistics over stored topic records: positions, repeats, lateness, senders, sizes.

Records are identified by ``(topic, kafka_partition, kafka_offset)``; rows equal
in that triple are copies of one record. Groupings below combine map-side, so
a sender or payload holding a large share of the records is reduced before the
shuffle; order-dependent scans over a topic partition are split into offset
ranges so one large partition is not handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = ["topic", "kafka_partition", "kafka_offset"]

# Offsets per range when scanning a topic partition in offset order.
OFFSET_RANGE = 1 << 16


def site(key: Column) -> Column:
    """Sending site: the record key as text, byte for byte; null for no key."""
    return key.cast("string")


def records_once(records: DataFrame) -> DataFrame:
    """One row per record position (exact repeated rows counted once)."""
    return records.dropDuplicates(POSITION)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, repeats, gaps, time range."""
    per_position = records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("msg_ts").alias("_ts_min"), F.max("msg_ts").alias("_ts_max")
    )
    return per_position.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("repeated_rows"),
        F.min("_ts_min").alias("first_ts"),
        F.max("_ts_max").alias("last_ts"),
    ).withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).select(
        "topic", "kafka_partition", "min_offset", "max_offset", "records", "repeated_rows", "missing", "first_ts", "last_ts"
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records created earlier than some record at a smaller offset of the same
    partition, with the lag behind the greatest such time in seconds.

    The running maximum is computed in two levels: per offset range (a small
    table whose prefix maximum is taken per partition), then within each range,
    so the scan is spread over ranges rather than one task per partition.
    """
    once = records_once(records).select(*POSITION, "msg_ts").withColumn(
        "_range", F.floor(F.col("kafka_offset") / OFFSET_RANGE).cast("bigint")
    )
    per_range = once.groupBy("topic", "kafka_partition", "_range").agg(F.max("msg_ts").alias("_range_max"))
    before = Window.partitionBy("topic", "kafka_partition").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_range.select("topic", "kafka_partition", "_range", F.max("_range_max").over(before).alias("_prefix"))
    within = Window.partitionBy("topic", "kafka_partition", "_range").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = once.join(prefix, ["topic", "kafka_partition", "_range"])
    prior = F.greatest(F.col("_prefix"), F.max("msg_ts").over(within))
    return (
        joined.withColumn("_prior", prior)
        .where(F.col("msg_ts") < F.col("_prior"))
        .select(
            *POSITION,
            "msg_ts",
            _seconds(F.col("_prior") - F.col("msg_ts"))
            .alias("lag_seconds"),
        )
    )


def _seconds(interval: Column) -> Column:
    """Length of a day-time interval, whatever the session's time zone."""
    days, hours, minutes, seconds = (F.extract(F.lit(part), interval) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((days * 24 + hours) * 3600 + minutes * 60).cast("double") + seconds.cast("double")


def dedupe_with_resends(records: DataFrame) -> DataFrame:
    """One row per record position with its number of copies, and ``resend``:
    an earlier offset of the same partition carries an equal non-null payload
    and an equal key (two null keys are equal).

    Of each message only the first offset is kept, found by payload digest. Those
    positions are looked up by position, so payloads are shuffled once and a message
    sent very often is no hot key.
    """
    per_position = records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        *[F.any_value(c).alias(c) for c in ("msg_ts", "msg_key", "msg_value")],
    )
    firsts = (
        records.where(F.col("msg_value").isNotNull())
        .groupBy("topic", "kafka_partition", "msg_key", F.sha2("msg_value", 256).alias("_digest"))
        .agg(F.min("kafka_offset").alias("kafka_offset"))
        .select(*POSITION, F.lit(True).alias("_first"))
    )
    resend = F.col("msg_value").isNotNull() & F.col("_first").isNull()
    return per_position.join(firsts, POSITION, "left").select(*POSITION, "msg_ts", "msg_key", "msg_value", "copies", resend.alias("resend"))


def payload_sizes(records: DataFrame) -> DataFrame:
    size = F.octet_length(F.col("msg_value"))
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("msg_value").isNull()).cast("bigint").alias("null_payloads"),
        F.min(size).cast("bigint").alias("min_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"),
        F.count_if(size > 4096).cast("bigint").alias("over_4k"),
    )


def distinct_payloads_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and a HyperLogLog++ estimate of distinct payloads per topic and day."""
    return records.groupBy("topic", F.to_date("msg_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("msg_value", rsd).cast("bigint").alias("distinct_payloads"),
    )


def heavy_sites(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Sites with at least ``share`` of the keyed records, with their counts.

    Counts per site are exact: the grouping combines map-side into one row per
    site and partition, so even the busiest sender costs one row per task.
    """
    keyed = records.where(F.col("msg_key").isNotNull())
    per_site = keyed.groupBy(site(F.col("msg_key")).alias("site")).agg(F.count(F.lit(1)).alias("records"))
    total = keyed.agg(F.count(F.lit(1)).alias("_n"))
    return per_site.crossJoin(F.broadcast(total)).where(F.col("records") >= F.lit(share) * F.col("_n")).drop("_n")
