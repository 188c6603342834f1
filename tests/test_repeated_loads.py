"""Jobs that add to a log or an archive must add nothing when they run again."""

import datetime as dt

from tidemark.plans import archive, producers, topics
from tidemark.sources.tables import FEED_LINE_SCHEMA, RECORD_SCHEMA, read_table


def test_finishing_runs_again_appends_only_what_is_missing(spark, odd, scratch):
    out = f"{scratch}/log"
    first = sorted(map(str, producers.finish_interrupted_runs(spark, odd, out).collect()))
    assert first and sorted(map(str, producers.finish_interrupted_runs(spark, odd, out).collect())) == first
    # a log that holds half of the messages, as after an interrupted run
    half = f"{scratch}/half"
    spark.read.parquet(out).where("n % 2 = 0").write.parquet(half)
    assert sorted(map(str, producers.finish_interrupted_runs(spark, odd, half).collect())) == first


def test_archive_does_not_depend_on_how_it_is_loaded(spark, odd, scratch):
    whole = archive.event_archive_by_day(spark, odd, f"{scratch}/whole")
    records, lines = read_table(spark, odd, "topic_records"), read_table(spark, odd, "feed_lines")
    base = f"{scratch}/parts"
    archive.load_archive(records.where("offset % 3 = 0"), lines.where("source_id % 2 = 1"), base)
    archive.load_archive(records.where("offset % 2 = 0"), lines.limit(0), base)
    parts = archive.load_archive(records, lines, base).select(whole.columns)
    assert whole.count() and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    bad = [spark.read.parquet(f"{scratch}/{x}/quarantine") for x in ("whole", "parts")]
    assert bad[0].count() == bad[1].count() > 0


def test_archive_reads_its_input_once_for_each_table(spark, odd, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records, lines = read_table(spark, odd, "topic_records"), read_table(spark, odd, "feed_lines")
    n = records.count() + lines.count()
    found = []
    for _ in range(2):
        before = read.value
        found.append(archive.load_archive(*(t.mapInArrow(counted, t.schema) for t in (records, lines)), scratch).count())
        # a later load also looks at the input's days, to read no others of the archive
        assert read.value - before == n * (1 + len(found))
    assert found[0] == found[1] > 0


def test_archive_keeps_adding_rows_without_a_time(spark, scratch):
    # made-up rows: copies, null contents, and one without a time, which equals no archived row and so enters with each load
    time = dt.datetime(2024, 1, 1)
    log = [(None, b"a\t1", "t", 0, 1, time, 0)] * 2 + [(None, None, "t", 0, 2, time, 0), (None, b"a\t3", "t", 0, 3, None, 0)]
    feed = [(1, time, "b\t1"), (1, time, "b\t1"), (1, time, None), (1, time, ""), (None, time, "b\t2")]
    records, lines = spark.createDataFrame(log, RECORD_SCHEMA), spark.createDataFrame(feed, FEED_LINE_SCHEMA)
    counts = [(archive.load_archive(records, lines, scratch).count(), spark.read.parquet(f"{scratch}/quarantine").count()) for _ in range(2)]
    assert counts == [(4, 3), (6, 3)]


def test_label_rule_reads_numbers_of_any_length(spark, scratch):
    # made-up ids: beyond 64 bits, with leading zeros, signs and a line break
    ids = {"7" * 30: "format", "1" * 30 + "00": "label", " " + "7" * 30: None, " 007": "format", " +7": "format", " -7": None, " 0": "label", " 7\n": "format", " x": "format"}
    time = dt.datetime(2024, 1, 1)
    rows = [("t", 0, i, time, 0, None, f"stream event legitimate \t{text}".encode()) for i, text in enumerate(ids)]
    columns = [f.name for f in RECORD_SCHEMA]
    frame = [dict(zip(("topic", "partition", "offset", "timestamp", "timestampType", "key", "value"), r)) for r in rows]
    spark.createDataFrame([tuple(f[c] for c in columns) for f in frame], RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    found = {r.offset: r.reason for r in topics.label_rule_violations(spark, scratch).collect()}
    assert found == {i: reason for i, reason in enumerate(ids.values()) if reason}
