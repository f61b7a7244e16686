import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from screenwise.functions.messages import encode_message_value
from screenwise.indicators import INDICATORS
from screenwise.plans.scoring import score
from screenwise.sources.topics import TopicStore, as_messages, publish, read_topics


def indicator_rows(spark, n, bad=()):
    """Made-up records: n valid JSON payloads, then the given bad payloads."""
    rows = []
    for i in range(n):
        vals = {name: float((i * (k + 3)) % (13 if name in ("Age", "BMI") else 2)) for k, name in enumerate(INDICATORS)}
        vals["BMI"] = float(18 + i % 40)
        rows.append((i, vals))
    df = spark.createDataFrame([(i, *[v[n] for n in INDICATORS]) for i, v in rows], ["i", *INDICATORS])
    msgs = as_messages(df, "t", encode_message_value(INDICATORS), key=F.col("i").cast("string").cast("binary"))
    if bad:
        extra = spark.createDataFrame([(b,) for b in bad], "v binary")
        msgs = msgs.unionByName(as_messages(extra, "t", F.col("v")))
    return df, msgs


def test_read_topics_ignores_unknown_topics(spark, scratch):
    store = TopicStore.directory(os.path.join(scratch, "in"))
    _, msgs = indicator_rows(spark, 4)
    publish(msgs, store, "t")
    assert read_topics(spark, store, ["t", "nope"]).count() == 4
    assert read_topics(spark, store, ["nope"]).count() == 0


def test_exactly_once_survives_rerun_and_redelivery(spark, scratch):
    from screenwise.streaming.jobs import dedupe_scored, exactly_once_scoring

    store = TopicStore.directory(os.path.join(scratch, "in"))
    _, msgs = indicator_rows(spark, 30)
    publish(msgs, store, "t")
    run = os.path.join(scratch, "run")
    first = exactly_once_scoring(spark, TopicStore.stored_table(store.topic_path("t")), run, ["t"]).count()
    assert first == 30
    # Redeliver the same records (same positions) as a new file of the topic.
    records = read_topics(spark, store, ["t"])
    records.write.mode("append").parquet(store.topic_path("t"))
    again = exactly_once_scoring(spark, TopicStore.stored_table(store.topic_path("t")), run, ["t"])
    assert again.count() == 30
    assert again.select("topic", "kafka_partition", "kafka_offset").distinct().count() == 30
    deduped = dedupe_scored(again.unionByName(again))
    assert deduped.count() == 30 and {r.copies for r in deduped.collect()} == {2}


def stored_records(spark, rows):
    from screenwise.sources.tables import RECORD_SCHEMA

    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_hourly_counts_and_dedupe_equal_batch_with_late_records(spark, scratch):
    import datetime as dt

    from screenwise.streaming.jobs import dedupe_positions_stream, hourly_site_volume

    t0 = dt.datetime(2026, 3, 10, 12, 30)
    ok = b'{' + b",".join(b'"%s": 1' % n.encode() for n in INDICATORS) + b'}'
    # Made-up records: the second delivery holds a copy, a record five days late and a bad payload.
    first = [("t", 0, i, t0 + dt.timedelta(minutes=20 * i), b"site-1" if i % 2 else None, ok) for i in range(10)]
    second = [
        ("t", 0, 3, first[3][3], first[3][4], ok),
        ("t", 0, 10, t0 - dt.timedelta(days=5), b"site-2", ok),
        ("t", 0, 11, t0 + dt.timedelta(hours=5), b"site-2", b"junk"),
    ]
    folder = os.path.join(scratch, "records")
    stored_records(spark, first).write.parquet(folder)
    run = os.path.join(scratch, "run")
    store = TopicStore.stored_table(folder)
    hourly_site_volume(spark, store, run, ["t"])
    dedupe_positions_stream(spark, store, run, ["t"])
    stored_records(spark, second).write.mode("append").parquet(folder)
    hourly = hourly_site_volume(spark, store, run, ["t"])
    dedup = dedupe_positions_stream(spark, store, run, ["t"])
    everything = {(r[0], r[1], r[2]): r for r in first + second}
    want = {}
    for (_, _, _), r in everything.items():
        hour = r[3].replace(minute=0, second=0, microsecond=0)
        site = r[4].decode() if r[4] else None
        rec, val = want.get((hour, site), (0, 0))
        want[(hour, site)] = (rec + 1, val + (r[5] == ok))
    got = {(r.hour, r.site): (r.records, r.valid) for r in hourly.collect()}
    assert got == want
    assert sorted(r.kafka_offset for r in dedup.collect()) == list(range(12))


def test_streams_read_every_stored_topic(spark, scratch):
    from screenwise.sources.tables import RECORD_SCHEMA
    from screenwise.streaming import jobs

    payload = indicator_rows(spark, 1)[1].first()["msg_value"]
    names = [f.name for f in RECORD_SCHEMA.fields]
    made_up = {"kafka_partition": 0, "kafka_offset": 0, "msg_ts": dt.datetime(2024, 1, 1), "msg_key": b"site-1", "msg_value": payload}
    rows = [tuple((made_up | {"topic": t}).get(n) for n in names) for t in ("screening_intake", "screening_backfill", "a_new_topic")]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(scratch, "health_messages.parquet"))
    assert "a_new_topic" in {r.topic for r in jobs.score_message_stream(spark, scratch).collect()}
    assert jobs.stream_dedupe_topic_positions(spark, scratch).count() == 3
    assert jobs.exactly_once_topic_output(spark, scratch).count() == 3
    assert sum(r[0] for r in jobs.hourly_site_volume_stream(spark, scratch).select("records").collect()) == 3


def test_a_repeated_batch_replaces_its_earlier_attempt(spark, scratch):
    from screenwise.sources.topics import publish_batch, read_topic_stream

    store = TopicStore.directory(scratch)
    _, msgs = indicator_rows(spark, 6)
    publish_batch(msgs.limit(4), store, "t", 0)
    publish_batch(msgs, store, "t", 0)
    publish_batch(msgs, store, "t", 1)
    topic = read_topics(spark, store, ["t"])
    assert topic.count() == 12
    assert topic.select("kafka_partition", "kafka_offset").distinct().count() == 12
    publish(msgs, store, "t")
    assert read_topics(spark, store, ["t"]).count() == 18
    seen = read_topic_stream(spark, store, ["t"]).writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    seen.awaitTermination()
    assert spark.table("seen").count() == 18


def test_results_topics_are_followed_together(spark, scratch):
    from screenwise.streaming import jobs

    source = TopicStore.directory(os.path.join(scratch, "in"))
    for topic, n in (("a", 5), ("b", 3)):
        publish(indicator_rows(spark, n, bad=[b"junk"])[1].withColumn("topic", F.lit(topic)), source, topic)
    run = os.path.join(scratch, "run")
    store = jobs.score_each_topic(spark, source, run, ["a", "b"])

    def follow(name, topics):
        out = os.path.join(scratch, name)
        jobs.await_all([jobs.start_following(spark, store, topics, out, out + "-checkpoint")])
        return sorted(tuple(r) for r in spark.read.parquet(out).collect())

    together = follow("both", ["a_results", "b_results", "later_results"])
    assert [r[0] for r in together] == ["a_results"] * 5 + ["b_results"] * 3
    assert together == follow("turned", ["b_results", "a_results"]) == sorted(follow("a", ["a_results"]) + follow("b", ["b_results"]))

    # A follower that keeps running sees what reaches any topic after it began, a new one too.
    out = os.path.join(scratch, "live")
    live = jobs.start_following(spark, store, ["a_results", "later_results"], out, out + "-checkpoint", until_caught_up=False)
    try:
        live.processAllAvailable()
        assert spark.read.parquet(out).count() == 5
        for topic, n in (("a", 2), ("later", 4)):
            publish(indicator_rows(spark, n)[1].withColumn("topic", F.lit(topic)), source, topic)
        jobs.score_each_topic(spark, source, run, ["a", "later"])
        live.processAllAvailable()
        assert {r.topic: r["count"] for r in spark.read.parquet(out).groupBy("topic").count().collect()} == {"a_results": 7, "later_results": 4}
    finally:
        live.stop()
