"""Topic descriptors and the checkpointed ingest entry points."""

from tidemark.operators import codec
from tidemark.sources.sinks import audit_log, rotated_file_sink, read_rotated
from tidemark.sources.tables import RECORD_SCHEMA
from tidemark.sources.topics import KafkaTopic, ParquetTopic, topic_publish, topic_replay
from tidemark.streaming.ingest import ingest_pipeline, resume_ingest


def test_kafka_options():
    topic = KafkaTopic("realtime-events", {"kafka.bootstrap.servers": "broker:9092"}, acks="1")
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "realtime-events", "startingOffsets": "earliest",
    }
    assert topic.writer_options() == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1", "topic": "realtime-events"}
    assert "topic" not in KafkaTopic(None, {}, acks="all").writer_options()


def test_publish_replay_and_checkpointed_pipeline(spark, scratch):
    topic = ParquetTopic(path=f"{scratch}/topic", name="realtime-events")
    first = codec.generate_events(spark, 300).withColumnRenamed("id", "n")
    topic_publish(first, topic)
    replayed = topic_replay(spark, topic)
    assert replayed.count() == 300
    assert replayed.select("value").distinct().count() == 300
    ingest_pipeline(spark, topic, f"{scratch}/run")
    audit = spark.read.parquet(f"{scratch}/run/audit")
    assert audit.count() == 300 and audit.where("stage = 'ingest'").count() == 300
    # a second publish is picked up by the next run of the same consumer, and nothing is logged twice
    topic_publish(codec.generate_events(spark, 200).withColumnRenamed("id", "n"), topic)
    ingest_pipeline(spark, topic, f"{scratch}/run")
    assert spark.read.parquet(f"{scratch}/run/audit").count() == 500
    ingest_pipeline(spark, topic, f"{scratch}/run")
    assert spark.read.parquet(f"{scratch}/run/audit").count() == 500


def test_resume_ingest_keeps_one_position_per_consumer(spark, scratch):
    topic = ParquetTopic(path=f"{scratch}/topic", name="t")
    topic_publish(codec.generate_events(spark, 120).withColumnRenamed("id", "n"), topic)
    for consumer in ("a", "b"):
        stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(topic.path)
        resume_ingest(stream, f"{scratch}/out-{consumer}", f"{scratch}/positions", consumer)
    for consumer in ("a", "b"):
        assert spark.read.parquet(f"{scratch}/out-{consumer}").count() == 120


def test_audit_log_partitions_by_stage(spark, scratch):
    rows = spark.createDataFrame([("x", "1"), (None, "2")], "legitimate_event string, legitimate_event_id string")
    audit_log(codec.trace_lines(rows, "write"), scratch)
    audit_log(codec.trace_lines(rows, "feed"), scratch)
    back = spark.read.parquet(scratch)
    assert sorted((r["stage"], r["line"]) for r in back.collect()) == [
        ("feed", "trace: [null, 2]"), ("feed", "trace: [x, 1]"), ("write", "trace: [null, 2]"), ("write", "trace: [x, 1]"),
    ]


def test_rotated_file_sink_text_and_quarantine(spark, scratch):
    import datetime as dt

    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    # made-up writer rows: one holds a line break and one a null field, both must be set aside
    rows = [
        (1, "w", base, "stream event legitimate ", " 1"),
        (2, "w", base + dt.timedelta(seconds=1), "stream event legitimate ", " 2"),
        (3, "w", base + dt.timedelta(seconds=3), "bad\nlabel", " 3"),
        (4, "w", base + dt.timedelta(seconds=4), None, " 4"),
        (5, "w", base + dt.timedelta(seconds=5), "stream event illegitimate ", "100"),
    ]
    df = spark.createDataFrame(rows, "row_id long, writer string, ts timestamp, legitimate_event string, legitimate_event_id string")
    rotated_file_sink(df, f"{scratch}/files", "writer", "ts", "row_id", 2000, sep="|", quarantine=f"{scratch}/q")
    back = sorted(map(tuple, read_rotated(spark, f"{scratch}/files", ["writer"]).collect()))
    assert back == sorted([("w", 0, "stream event legitimate | 1"), ("w", 0, "stream event legitimate | 2"), ("w", 0, "stream event illegitimate |100")])
    assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_restart_on_published_events(spark, sf001, scratch):
    from tidemark.sources.tables import read_table

    events = read_table(spark, sf001, "events").select("event_id")
    wire = codec.encode_events(events).withColumnRenamed("event_id", "n")
    topic = ParquetTopic(path=f"{scratch}/topic", name="realtime-events")
    counts = []
    for step in [wire.where("n < 5000"), wire.where("n >= 5000"), None]:
        if step is not None:
            topic_publish(step, topic)
        ingest_pipeline(spark, topic, f"{scratch}/run")
        counts.append(spark.read.parquet(f"{scratch}/run/audit").count())
    assert counts == [5000, 10000, 10000]
    lines = {r["line"] for r in spark.read.parquet(f"{scratch}/run/audit").collect()}
    assert "trace: [stream event illegitimate , 0]" in lines and "trace: [stream event legitimate ,  1]" in lines
