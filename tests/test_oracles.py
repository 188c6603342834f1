"""Every job that has reference SQL must equal DuckDB over the same tables.

A job ``name`` in a plans module is paired with the module constant
``NAME_SQL``. Runs at sf0.01 and on the odd tables (nulls, copies, repeated keys).
"""

import pytest

from tests.helpers import assert_same
from tidemark.plans import consumers, producers, topics


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_processing_delay_small_chunks_match_reference(spark, data_root, scale, monkeypatch):
    from tidemark.operators import ordered

    # many 16-offset chunks, one-minute commit buckets and sliced staircase scans
    monkeypatch.setattr(consumers, "OFFSET_CHUNK", 16)
    monkeypatch.setattr(consumers, "COMMIT_BUCKET_US", 60_000_000)
    monkeypatch.setattr(ordered, "SLICE_ROWS", 40)
    monkeypatch.setattr(ordered, "SMALL_INPUT_BYTES", 0)
    folder = f"{data_root}/{scale}"
    assert_same(consumers.consumer_processing_delay(spark, folder), consumers.CONSUMER_PROCESSING_DELAY_SQL, folder)


def test_reconciliation_with_hot_texts_matches_reference(spark, scratch):
    import datetime as dt

    from tidemark.plans import producers

    # made-up runs and records: 120 runs of 6 messages on one topic, so each text is a key with 120 copies
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    runs = [(i, f"p-{i % 7}", "t", t0 + dt.timedelta(minutes=i % 50), 6, 3 if i % 2 else None, "1") for i in range(120)]
    spark.createDataFrame(
        runs, "run_id long, producer string, topic string, started_at timestamp, n_messages long, every int, acks string"
    ).write.parquet(f"{scratch}/producer_runs.parquet")
    texts = [f"stream event legitimate \t {n}" for n in (1, 2, 4, 5)] + [f"stream event illegitimate \t{n}" for n in (0, 3)]
    recs = []
    for i in range(900):
        value = texts[(i * 7) % len(texts)].encode() if i % 11 else b"stream event other \t 9"
        # run ids 120 and above are unlisted; every seventh record has none, every fifth a null value
        recs.append(("t", i % 3, i, t0, i % 130 if i % 7 else None, value if i % 5 else None))
    recs += recs[:40]  # redelivered copies
    spark.createDataFrame(
        recs, "topic string, partition int, offset long, timestamp timestamp, run_id long, value binary"
    ).write.parquet(f"{scratch}/run_records.parquet")
    assert_same(producers.producer_run_reconciliation(spark, scratch), producers.PRODUCER_RUN_RECONCILIATION_SQL, scratch)


def test_throughput_anomalies_on_made_up_traffic(spark, scratch):
    import datetime as dt

    from tidemark.plans import topics

    # made-up traffic: topic "a" carries 19, 20, 21 records a minute, a spike of 60 in minute 30 and
    # silence in minute 45; minute 10 is redelivered in full; topic "b" is a flat 5 a minute
    t0 = dt.datetime(2024, 2, 3, 4, 0, tzinfo=dt.timezone.utc)
    recs, offset = [], 0
    for topic, minutes, rate in (("a", 61, lambda m: 60 if m == 30 else 0 if m == 45 else 19 + m % 3), ("b", 11, lambda m: 5)):
        for m in range(minutes):
            for i in range(rate(m)):
                row = (topic, 0, offset, t0 + dt.timedelta(minutes=m, seconds=i), 0, None, b"stream event legitimate \t 1")
                recs.append(row)
                if topic == "a" and m == 10:
                    recs.append(row)
                offset += 1
    spark.createDataFrame(
        recs, "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
    ).write.parquet(f"{scratch}/topic_records.parquet")
    got = topics.throughput_anomaly_detection(spark, scratch).collect()
    flagged = sorted((r.topic, int((r.minute.timestamp() - t0.timestamp()) // 60), r.kind, r.n_records, r.baseline) for r in got)
    assert flagged == [("a", 30, "spike", 60, 20.0), ("a", 45, "drop", 0, 20.0)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_retry_duplicates_with_hash_collisions_match_reference(spark, data_root, scale, monkeypatch):
    from pyspark.sql import functions as F

    from tidemark.plans import topics

    # a digest with three values is the same for many different messages, and two-second buckets put many
    # records near a bucket edge
    monkeypatch.setattr(topics, "_message_digest", lambda: F.pmod(F.xxhash64(F.col("value")), F.lit(3)))
    monkeypatch.setattr(topics, "RETRY_BUCKET_US", 2_000_000)
    folder = f"{data_root}/{scale}"
    assert_same(topics.producer_retry_duplicates(spark, folder), topics.PRODUCER_RETRY_DUPLICATES_SQL, folder)


def test_retry_duplicates_read_the_log_once_and_join_nothing(spark, odd):
    plan = topics.producer_retry_duplicates(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_retry_duplicates_compare_whole_messages(spark, scratch):
    import datetime as dt
    import hashlib

    from tidemark.sources.tables import RECORD_SCHEMA

    # made-up messages on both sides of the length from which a digest stands for them, and odd keys
    long = b"x" * 32
    rows = [
        (0, 0.0, None, long), (1, 0.5, None, long), (2, 0.6, None, long + b"x"), (3, 0.7, None, long[:31]), (4, 0.8, None, long[:31]),
        (5, 0.9, None, hashlib.sha256(long).digest()), (6, 0.9, b"", long), (7, 0.9, long, long), (8, 1.0, long, long), (8, 1.0, long, long),
        (9, 1.5, None, long), (10, 2.500001, None, long), (11, 59.5, b"k", b""), (12, 60.5, b"k", b""), (13, 60.500001, b"k", b""),
        (14, 61.0, None, None), (15, 61.0, None, None),
    ]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = [(key, value, "t", 0, offset, start + dt.timedelta(seconds=s), 0) for offset, s, key, value in rows]
    log += [(None, b"same", None, 0, 20 + i, start, 0) for i in range(2)]  # without a topic, equal to no other
    spark.createDataFrame(log, RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    found = topics.producer_retry_duplicates(spark, scratch).collect()
    assert sorted((r.offset, r.original_offset) for r in found) == [(1, 0), (4, 3), (8, 7), (9, 1), (12, 11), (13, 12)]
