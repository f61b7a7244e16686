import datetime as dt

from screenwise.operators.topic_stats import heavy_sites
from screenwise.plans.message_jobs import replay_from_offsets
from screenwise.sources.tables import RECORD_SCHEMA


def test_replay_from_offsets_decodes_text_and_counts_repeats_once(spark):
    t = dt.datetime(2026, 3, 5, 8, 0)
    # Made-up records: one with invalid UTF-8, one null payload, one exact repeat.
    rows = [
        ("a", 0, 0, t, None, b"x0"),
        ("a", 0, 1, t, None, b"bad\xffbyte"),
        ("a", 0, 1, t, None, b"bad\xffbyte"),
        ("a", 1, 0, t, None, None),
        ("a", 1, 1, t, None, b"y1"),
        ("a", 2, 0, t, None, b"z0"),
        ("b", 0, 5, t, None, b"other"),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = sorted((r.kafka_partition, r.kafka_offset, r.value) for r in replay_from_offsets(df, "a", {0: 1, 1: 0}).collect())
    assert got == [(0, 1, "bad�byte"), (1, 0, None), (1, 1, "y1"), (2, 0, "z0")]


def test_heavy_sites_stay_spread_over_tasks(spark):
    keys = [b"a-1"] * 60 + [b"b-1"] * 39 + [b"c-1"] + [None] * 50
    found = heavy_sites(spark.createDataFrame([(k,) for k in keys], "msg_key binary"), share=0.02)
    assert sorted(r.records for r in found.collect()) == [39, 60]
    assert "Window" not in found._jdf.queryExecution().toString()
