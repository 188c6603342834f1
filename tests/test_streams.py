"""Streaming operators: restarts neither lose nor repeat rows, and stream output equals batch output."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F
from tidemark.operators.ordered import sequence_numbers
from tidemark.plans.consumers import merge_positions
from tidemark.sources.tables import RECORD_SCHEMA, read_table
from tidemark.streaming import groups, state
from tidemark.streaming.ingest import ingest_stream
from tidemark.streaming.runner import run_until_caught_up


def test_ingest_resumes_from_stored_position(spark, sf001, scratch):
    records = read_table(spark, sf001, "topic_records").select(*RECORD_SCHEMA.fieldNames())
    early = records.where(F.col("offset") % 2 == 0)
    late = records.where(F.col("offset") % 2 == 1)
    topic = f"{scratch}/topic"

    def run():
        stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(topic)
        ingest_stream(stream, f"{scratch}/events", f"{scratch}/q", f"{scratch}/ck", mode="events")
        return spark.read.parquet(f"{scratch}/events").count(), spark.read.parquet(f"{scratch}/q").count()

    early.write.parquet(f"{topic}/a")
    n1, q1 = run()
    assert n1 + q1 == early.count()
    late.write.parquet(f"{topic}/b")
    n2, q2 = run()
    assert n2 + q2 == records.count()
    assert run() == (n2, q2)


def test_ingest_keeps_no_micro_batch_in_memory(spark, scratch, monkeypatch):
    # made-up messages: two that can be decoded, one that lost its tab
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate([b"a\t1", b"lost", b"b\t2"])]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch}/topic")
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *level: kept.append(self) or self)
    ingest_stream(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch}/topic"), f"{scratch}/events", f"{scratch}/bad", f"{scratch}/ck", mode="events")
    assert not kept
    assert sorted(r.legitimate_event_id for r in spark.read.parquet(f"{scratch}/events").collect()) == ["1", "2"]
    assert [bytes(r.raw) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [b"lost"]


def test_sequence_stream_equals_batch(spark, scratch, monkeypatch):
    """With a stop after the second micro-batch's rows are written and before its counters are."""
    rng = random.Random(1)
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(rng.randrange(4) or None, base + dt.timedelta(seconds=i), None if i % 17 == 0 else f"l{i}") for i in range(300)]
    first, second = rows[:150], rows[150:]
    schema = "source_id long, emitted_at timestamp, line string"

    def stop(*_):
        raise RuntimeError("stopped")

    for i, part in enumerate([first, second]):
        spark.createDataFrame(part, schema).write.parquet(f"{scratch}/in/p={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        if i == 1:
            with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
                stopped.setattr(state, "counters_after", stop)
                state.sequence_stream(stream, f"{scratch}/out", f"{scratch}/state", "source_id", ["emitted_at", "line"])
        numbered = state.sequence_stream(stream, f"{scratch}/out", f"{scratch}/state", "source_id", ["emitted_at", "line"])
    assert numbered.count() == len(rows)
    got = {(r["source_id"], r["emitted_at"], r["line"]): r["seq"] for r in numbered.collect()}
    batch = sequence_numbers(spark.createDataFrame(rows, schema), ["source_id"], [F.col("emitted_at"), F.col("line").asc_nulls_first()])
    want = {(r["source_id"], r["emitted_at"], r["line"]): r["seq"] for r in batch.collect()}
    assert got == want


def group_positions(spark, scratch, steps):
    """Positions of two made-up groups after each step of new records."""
    commits = spark.createDataFrame([("a", "t", 0, 2), ("b", "t", 0, 0), ("b", "t", 1, 7)], "group_id string, topic string, partition int, committed_offset long")
    found = []
    for i, offsets in enumerate(steps):
        rows = [(None, b"event\t1" if o % 3 else b"bad", "t", 0, o, dt.datetime(2024, 3, 4), 0) for o in offsets]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch}/log/p={i}")
        stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/log")
        found.append(sorted(tuple(r) for r in groups.resume_groups(stream, commits, f"{scratch}/groups").collect()))
    return found


def taken(spark, scratch):
    return [sorted((r.group_id, r.offset) for r in rows.collect()) for rows in groups.group_records(spark, f"{scratch}/groups")]


def test_groups_read_on_from_their_own_positions(spark, scratch):
    found = group_positions(spark, scratch, [[0, 1, 2, 3, 3], [2, 3], [4, 6]])
    first = [("a", "t", 0, 2, 4, 1, 1), ("b", "t", 0, 0, 4, 2, 2), ("b", "t", 1, 7, 7, 0, 0)]
    assert found[:2] == [first, first]  # redelivered records are not read again
    assert found[2] == [("a", "t", 0, 2, 7, 2, 2), ("b", "t", 0, 0, 7, 3, 3), ("b", "t", 1, 7, 7, 0, 0)]
    assert taken(spark, scratch) == [[("a", 2), ("a", 4), ("b", 1), ("b", 2), ("b", 4)], [("a", 3), ("a", 6), ("b", 0), ("b", 3), ("b", 6)]]


def test_stop_between_records_and_positions_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    store, calls = groups.store_positions, []

    def fail_once(positions, path):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("stopped before the positions were stored")
        store(positions, path)

    monkeypatch.setattr(groups, "store_positions", fail_once)
    with pytest.raises(Exception, match="stopped before"):
        group_positions(spark, scratch, [[0, 1, 2, 3]])
    assert taken(spark, scratch) == [[], []]
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{scratch}/log/none")
    stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/log")
    positions = groups.resume_groups(stream, None, f"{scratch}/groups").collect()
    assert sorted(tuple(r) for r in positions) == [("a", "t", 0, 2, 4, 1, 1), ("b", "t", 0, 0, 4, 2, 2), ("b", "t", 1, 7, 7, 0, 0)]
    assert taken(spark, scratch) == [[("a", 2), ("b", 1), ("b", 2)], [("a", 3), ("b", 0), ("b", 3)]]


def test_position_merge_is_order_free_and_idempotent(spark, sf001):
    commits = read_table(spark, sf001, "consumer_commits")
    a, b, c = commits.randomSplit([0.3, 0.3, 0.4], seed=4)
    whole = sorted(merge_positions(None, commits).collect())
    one = merge_positions(merge_positions(merge_positions(None, a), b), c)
    other = merge_positions(merge_positions(merge_positions(merge_positions(None, c), a), b), b)
    assert sorted(one.collect()) == whole
    assert sorted(other.collect()) == whole


def test_seen_offsets_stay_few_intervals():
    import numpy as np

    from tidemark.streaming.ingest import unseen_positions

    rng = np.random.default_rng(4)
    order, seen, bounds = rng.permutation(np.repeat(np.arange(5, 3005), 2)), set(), np.array([], dtype=np.int64)
    for part in np.array_split(order, 40):
        new, bounds = unseen_positions(part, bounds)
        expected = []
        for p in part.tolist():
            expected.append(p not in seen)
            seen.add(p)
        assert new.tolist() == expected
        inside = [p for a, b in bounds.reshape(-1, 2).tolist() for p in range(a, b)]
        assert inside == sorted(seen)
    assert bounds.tolist() == [5, 3005]


def test_dedup_over_lanes_and_without_offsets(spark, scratch, monkeypatch):
    from tidemark.streaming import ingest

    monkeypatch.setattr(ingest, "OFFSET_RUN", 10)
    monkeypatch.setattr(ingest, "LANES", 3)
    schema = "topic string, partition int, offset long, n int"
    for i, ids in enumerate([range(0, 200, 2), range(200)]):
        rows = [("t", 0, o, i) for o in ids for _ in range(2)] + [("t", 0, None, i)] * 2
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/lanes/in/p={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/lanes/in")
        run_until_caught_up(ingest.dedup_positions(stream).writeStream.format("parquet").option("path", f"{scratch}/lanes/out"), f"{scratch}/lanes/ck")
    out = spark.read.parquet(f"{scratch}/lanes/out").toPandas()
    assert sorted(out.offset.dropna()) == list(range(200))
    assert out.offset.isna().sum() == 4
    assert (out.n[out.offset % 2 == 0] == 0).all()


def test_dedup_across_restarts(spark, sf001, scratch):
    from tidemark.streaming.ingest import dedup_positions

    records = read_table(spark, sf001, "topic_records").select(*RECORD_SCHEMA.fieldNames())
    # deliver every record twice: once in the first half, again (with the rest) in the second
    parts = [records.where(F.col("offset") % 3 == 0), records]
    for i, part in enumerate(parts):
        part.write.parquet(f"{scratch}/in/p={i}")
        stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        run_until_caught_up(dedup_positions(stream).writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ck")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == records.select("topic", "partition", "offset").distinct().count()
    assert out.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_watermark_drops_records_over_an_hour_late(spark, scratch):
    from tidemark.streaming.windows import late_drop_window_counts

    day = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)

    def rec(offset, hh, mm):
        # made-up log records for this test
        value = f"stream event legitimate \t {offset}".encode()
        return (None, value, "t", 0, offset, day.replace(hour=hh, minute=mm), 0)

    steps = [
        [rec(0, 12, 1), rec(1, 12, 2), rec(2, 12, 15)],
        [rec(3, 14, 0)],  # watermark moves to 13:00
        [rec(4, 12, 5), rec(5, 13, 30)],  # 12:05 is more than an hour behind and dropped; 13:30 is kept
        [rec(6, 16, 0)],  # watermark moves to 15:00 and closes the windows before it
    ]
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch}/late/in/p={i}")
        stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/late/in")
        counts = late_drop_window_counts(stream)
        run_until_caught_up(counts.writeStream.outputMode("append").format("parquet").option("path", f"{scratch}/late/out"),
                            f"{scratch}/late/ck")
    got = sorted((r.window_start.astimezone(dt.timezone.utc).strftime("%H:%M"), r.n)
                 for r in spark.read.parquet(f"{scratch}/late/out").collect())
    assert got == [("12:00", 2), ("12:10", 1), ("13:30", 1), ("14:00", 1)]
