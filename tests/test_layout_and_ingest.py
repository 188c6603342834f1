"""File layouts and pipelines checked on the written files, plus laws without reference SQL."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import norm_rows
from tidemark.operators import layout
from tidemark.plans import ingest, producers, writers
from tidemark.plans import layout as layout_plans
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

FOLDER_QUERIES = [
    "replay_topic_batch",
    
]


def _files(path, pattern="*.parquet"):
    return sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True))


def test_rebalance_files_are_even(spark, sf001, scratch):
    recs = read_table(spark, sf001, "topic_records")
    out = f"{scratch}/out"
    layout.write_rebalanced(recs, out, n=8)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in _files(out)]
    assert len(counts) == 8
    mean = sum(counts) / 8
    assert max(counts) <= 1.1 * mean
    assert sum(counts) == recs.count()


def test_rows_reach_their_file_packed(spark):
    rows = spark.range(20_000).select("id", F.lit("the same words again").alias("text"), (F.col("id") % 3).cast("int").alias("file"))
    packed = rows.coalesce(1).mapInArrow(lambda batches: layout.pack_rows(batches, 3), "file int, rows binary")
    assert packed.agg(F.sum(F.length("rows"))).first()[0] < 20_000 * 8
    back = layout.gather_files(rows, 3)
    assert back.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count_distinct("file").alias("n")).where("n > 1").count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_groups_reach_their_file_densely_packed(spark, sf001):
    recs = read_table(spark, sf001, "topic_records")
    n_rows = recs.count()
    packed = layout.pack_groups(recs, ["topic"], ["partition", "offset"], 8)
    assert packed.agg(F.sum(F.length("rows"))).first()[0] < 16 * n_rows
    back = layout.consolidate(recs, ["topic"], ["partition", "offset"])
    assert back.schema == recs.schema
    assert norm_rows(back.collect()) == norm_rows(recs.collect())
    assert back.withColumn("task", F.spark_partition_id()).groupBy("topic").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0


def test_rows_of_any_type_are_consolidated(spark):
    rows = spark.range(0, 1000, 1, 3).selectExpr(
        "id", "if(id % 5 = 0, null, cast(id % 3 as short)) as part", "cast(id as decimal(20, 2)) as price", "date_add(date'1969-12-30', cast(id as int)) as day",
        "array(named_struct('a', id, 'b', null)) as list", "map('k', cast(id as double)) as pairs", "id % 2 = 0 as even", "timestamp_ntz'1500-01-01 00:00:00' as old", "id as _rank",
    )
    for per in (["part"], []):
        back = layout.consolidate(rows, per, ["id"])
        assert sorted(back.collect(), key=lambda r: r.id) == rows.orderBy("id").collect()
    assert back.rdd.getNumPartitions() == 1 and [r.id for r in back.collect()] == list(range(1000))
    numbers = spark.range(5)
    assert layout.consolidate(numbers, [], ["id"]).collect() == numbers.collect()


def test_rotated_folders_are_listed_by_few_tasks(spark, scratch):
    lines = spark.range(150, numPartitions=1).select(F.lit("w").alias("writer"), F.col("id").alias("segment"), F.lit("x").alias("value"))
    lines.write.partitionBy("writer", "segment").text(f"{scratch}/files")
    context, group = spark.sparkContext, "listing"
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    context.setJobGroup(group, "list the folders")
    try:
        back = sinks.read_rotated(spark, f"{scratch}/files", ["writer"])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism < 150
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    assert back.count() == 150


def test_consolidated_files_are_ordered(spark, sf001, scratch):
    recs = read_table(spark, sf001, "topic_records")
    out = f"{scratch}/out"
    layout.write_consolidated(recs, out, ["topic"], ["partition", "offset"])
    folders = glob.glob(os.path.join(out, "topic=*"))
    assert len(folders) == 10
    for folder in folders:
        files = _files(folder)
        assert len(files) == 1
        t = pq.read_table(files[0], columns=["partition", "offset"]).to_pylist()
        keys = [(r["partition"], r["offset"]) for r in t]
        assert keys == sorted(keys)


def test_sharding_keeps_keys_together(spark, odd, scratch):
    lines = read_table(spark, odd, "feed_lines")
    layout.write_sharded(lines, f"{scratch}/out", ["source_id"], n=16)
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == lines.count()
    assert back.groupBy("source_id").agg(F.countDistinct("shard").alias("s")).where("s > 1").count() == 0


def test_keyed_feed_ingest_law(spark, odd, scratch):
    out = ingest.keyed_feed_ingest(spark, odd, out=scratch)
    lines = read_table(spark, odd, "feed_lines")
    ok = lines.where(F.coalesce(F.col("line").rlike("\t[^\t]"), F.lit(False))).count()
    assert out.count() == ok
    assert out.where("stage <> 'keyed'").count() == 0
    spread = out.groupBy("legitimate_event", "legitimate_event_id").agg(F.countDistinct("shard").alias("s"))
    assert spread.where("s > 1").count() == 0
    assert out.where("shard < 0 OR shard >= 8").count() == 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() == lines.count() - ok


def test_run_messages_blocks_and_rules(spark):
    runs = spark.createDataFrame(
        [(1, "p", "t", 25_001, None, "1"), (2, "p", "t", 0, 5, "1"), (3, "p", "t", 10, 0, "all"), (4, "p", "t", 7, 3, "0")],
        "run_id long, producer string, topic string, n_messages long, every int, acks string",
    )
    msgs = producers.run_messages(runs, block=10_000)
    per_run = {r["run_id"]: r["c"] for r in msgs.groupBy("run_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert per_run == {1: 25_001, 4: 7}
    got = {(r["run_id"], r["n"]): bytes(r["value"]).decode() for r in msgs.where("run_id = 4").collect()}
    assert got[(4, 0)] == "stream event illegitimate \t0"
    assert got[(4, 1)] == "stream event legitimate \t 1"
    assert got[(4, 3)] == "stream event illegitimate \t3"
    nums = sorted(r["n"] for r in msgs.where("run_id = 1").select("n").collect())
    assert nums == list(range(25_001))


def test_runs_are_published_with_their_own_acks(spark):
    """A recording topic in place of a broker sees each run's messages with the run's setting."""
    seen = []

    class Recorder:
        honours_acks = True

        def __init__(self, acks):
            self.acks = acks

        def publish(self, df):
            seen.extend((self.acks, r.acks, r.run_id) for r in df.collect())

    producers.publish_runs(spark.createDataFrame([(1, "0"), (2, "1"), (3, "all"), (4, "1")], "run_id long, acks string"), Recorder)
    assert sorted(seen) == [("0", "0", 1), ("1", "1", 2), ("1", "1", 4), ("all", "all", 3)]


@pytest.mark.parametrize("query", [ingest.audit_log_table, ingest.keyed_feed_ingest, layout_plans.shard_by_key, layout_plans.shard_feed_by_source,
                                   layout_plans.consolidate_per_group, writers.rotated_event_files])
def test_empty_tables_give_empty_results(spark, data_root, scratch, query):
    for table in ("topic_records", "feed_lines", "writer_rows", "rotation_policies"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert query(spark, scratch).collect() == []


def test_rotated_files_lie_under_each_sinks_path(spark, data_root, scratch):
    writers.rotated_event_files(spark, f"{data_root}/sf0.001", out=f"{scratch}/out")
    used = {r.path.strip("/") for r in writers._with_sink_periods(spark, f"{data_root}/sf0.001", writers._rows(spark, f"{data_root}/sf0.001")).select("path").distinct().collect()}
    assert used and all(glob.glob(f"{scratch}/out/files/{path}/writer=*/segment=*/*.txt") for path in used)


def test_lines_are_written_by_tasks_in_whole_files_and_again_without_copies(spark, scratch):
    # made-up names with characters that folder names cannot hold as they are
    writers_ = ["a/b", "x=1 y", "ü%41", ""]
    rows = [(path, w, s, f"{w},{s},{i}") for path in ("/in/a", "/in/a/b") for w in writers_ for s in (0, 1) for i in range(3)]
    lines = spark.createDataFrame(rows, "path string, writer string, segment long, value string")
    for _ in range(2):
        sinks.write_on_disk(lines, scratch, "lines.txt")
    for path in ("/in/a", "/in/a/b"):
        expected = sorted((w or "", s, v) for p, w, s, v in rows if p == path)
        assert len(glob.glob(f"{scratch}{path}/writer=*/segment=*/*")) == 8
        back = sinks.read_rotated(spark, scratch + path, ["writer"]).collect()
        assert sorted((r.writer or "", r.segment, r.value) for r in back) == expected
    parts = spark.read.text(f"{scratch}/in/a/b").select("writer").distinct().collect()
    assert {r.writer for r in parts} == {"a/b", "x=1 y", "ü%41", None}
