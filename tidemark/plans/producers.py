"""Producer runs (``producer_runs``): generate, label, encode and publish each run's messages,
and reconcile what a run published with what reached its topic.

A run numbers its messages 0 .. n_messages - 1 and labels every ``every``-th
number (0 included; null means 100) illegitimate. Numbers are generated in
two steps: a run becomes one row per block of ``BLOCK`` numbers, the blocks
are spread over tasks, and each block expands locally, so a run of any size
is generated in parallel and no single row holds a huge array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codec as C
from tidemark.session import work_area
from tidemark.sources.tables import read_table
from tidemark.sources.topics import ParquetTopic

BLOCK = 10_000
ACKS = ("0", "1", "all")


def valid_runs(runs: DataFrame) -> DataFrame:
    """Runs with a usable labelling step (``every`` defaults to 100; below 1 is rejected)."""
    return runs.withColumn("every", F.coalesce(F.col("every"), F.lit(C.DEFAULT_EVERY))).where(F.col("every") >= 1)


def run_messages(runs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per (run, n) with the keyless wire-text ``value`` as bytes."""
    runs = valid_runs(runs).where(F.col("n_messages") > 0)
    blocks = runs.withColumn("_b", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_messages") / block).cast("bigint") - 1)))
    n_parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(n_parts, "run_id", "_b")
    lo = F.col("_b") * block
    hi = F.least(F.col("n_messages"), lo + block) - 1
    nums = blocks.withColumn("n", F.explode(F.sequence(lo, hi))).drop("_b")
    return nums.withColumn("key", F.lit(None).cast("binary")).withColumn("value", C.wire_text("n", F.col("every")).cast("binary"))


def publish_runs(messages: DataFrame, topic_for) -> None:
    """Publish messages grouped by the run's ``acks`` setting; ``topic_for(acks)`` returns the topic to write with."""
    if not topic_for("1").honours_acks:
        topic_for("1").publish(messages)
        return
    unknown = messages.where(~F.col("acks").isin(*ACKS)).limit(1).count()
    if unknown:
        raise ValueError("acks must be one of 0, 1 or all")
    for acks in ACKS:
        topic_for(acks).publish(messages.where(F.col("acks") == acks))


def publish_producer_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Number, label and encode each run's messages, append them to the run's topic, and read the topic back."""
    runs = read_table(spark, folder, "producer_runs")
    msgs = run_messages(runs).select("run_id", "topic", "n", "acks", "key", "value")
    root = out or work_area(spark, "publish_producer_runs")
    # A Parquet log keeps every topic in one folder, like one cluster; acks has no meaning for files,
    # while a Kafka deployment passes lambda acks: KafkaTopic(None, options, acks).
    publish_runs(msgs, lambda acks: ParquetTopic(root))
    back = spark.read.parquet(root)
    return back.select("run_id", "topic", "n", "key", "value")


PUBLISH_PRODUCER_RUNS_SQL = """
WITH r AS (SELECT run_id, topic, n_messages, coalesce(every, 100) AS every FROM producer_runs WHERE coalesce(every, 100) >= 1),
g AS (SELECT run_id, topic, every, unnest(range(n_messages)) AS n FROM r)
SELECT run_id, topic, n, NULL::BLOB AS key,
       encode(CASE WHEN n % every = 0 THEN 'stream event illegitimate ' || chr(9) || n::VARCHAR
                   ELSE 'stream event legitimate ' || chr(9) || ' ' || n::VARCHAR END) AS value
FROM g
"""


def finish_interrupted_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish each run's messages that never reached the log, and read them back.

    A message has arrived when a record carries its run id, topic and exact
    bytes. ``out`` is the log to append to. What it holds counts as arrived
    too, so running the job again, also after it broke off, appends only what
    is still missing.
    """
    runs = read_table(spark, folder, "producer_runs")
    msgs = run_messages(runs).select("run_id", "topic", "n", "acks", "key", "value")
    root = out or work_area(spark, "finish_interrupted_runs")
    log = ParquetTopic(root)
    log.publish(msgs.limit(0))  # a new log exists from here on, with its columns
    message = ["run_id", "topic", "value"]
    arrived = read_table(spark, folder, "run_records").select(message).unionByName(spark.read.parquet(root).select(message))
    publish_runs(msgs.join(arrived, message, "left_anti"), lambda acks: log)
    return spark.read.parquet(root).select("run_id", "topic", "n", "value")


FINISH_INTERRUPTED_RUNS_SQL = f"""
SELECT run_id, topic, n, value FROM ({PUBLISH_PRODUCER_RUNS_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM run_records r WHERE r.run_id = m.run_id AND r.topic = m.topic AND r.value = m.value)
"""


def _run_records(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The log that the runs publish to, each position once."""
    return read_table(spark, folder, "run_records").select("topic", "partition", "offset", *columns).distinct()


def producer_run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a run that the log lacks ("missing") or holds too often or should not hold ("extra"), with how many.

    Published messages count 1 and records of a listed run count -1; what does
    not sum up to zero per run, topic and value is reported. One aggregation
    with map-side sums, no join of messages with records.
    """
    runs = read_table(spark, folder, "producer_runs")
    sent = run_messages(runs).select("run_id", "topic", "value", F.lit(1).alias("_n"))
    listed = _run_records(spark, folder, ["run_id", "value"]).join(runs.select("run_id"), "run_id", "left_semi")
    got = listed.select("run_id", "topic", "value", F.lit(-1).alias("_n"))
    off = sent.unionByName(got).groupBy("run_id", "topic", "value").agg(F.sum("_n").alias("_n")).where("_n != 0")
    status = F.when(F.col("_n") > 0, "missing").otherwise("extra")
    return off.select("run_id", "topic", "value", status.alias("status"), F.abs("_n").alias("n"))


PRODUCER_RUN_RECONCILIATION_SQL = """
WITH r AS (SELECT run_id, topic, n_messages, coalesce(every, 100) AS every FROM producer_runs WHERE coalesce(every, 100) >= 1),
e AS (SELECT run_id, topic, encode(CASE WHEN n % every = 0 THEN 'stream event illegitimate ' || chr(9) || n::VARCHAR
                                        ELSE 'stream event legitimate ' || chr(9) || ' ' || n::VARCHAR END) AS value
      FROM (SELECT run_id, topic, every, unnest(range(n_messages)) AS n FROM r WHERE n_messages > 0)),
d AS (SELECT DISTINCT topic, partition, "offset", run_id, value FROM run_records WHERE run_id IN (SELECT run_id FROM producer_runs)),
g AS (SELECT run_id, topic, value, count(*) AS got FROM d GROUP BY ALL)
SELECT coalesce(e.run_id, g.run_id) AS run_id, coalesce(e.topic, g.topic) AS topic, coalesce(e.value, g.value) AS value,
       CASE WHEN got IS NULL THEN 'missing' ELSE 'extra' END AS status,
       CASE WHEN got IS NULL THEN 1 WHEN e.run_id IS NULL THEN got ELSE got - 1 END::BIGINT AS n
FROM e FULL JOIN g ON e.run_id = g.run_id AND e.topic = g.topic AND e.value = g.value
WHERE got IS NULL OR e.run_id IS NULL OR got > 1
"""


def publish_to_arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer run: how long after the run's start its records reached the log, in milliseconds.

    Records count for the run whose id they carry, in its own topic. A run
    without records has null latencies.
    """
    runs = read_table(spark, folder, "producer_runs").select("run_id", "topic", "started_at")
    records = _run_records(spark, folder, ["run_id", "timestamp"])
    took = F.floor((F.unix_micros("timestamp") - F.unix_micros("started_at")) / 1000)
    found = records.join(runs, ["run_id", "topic"]).select("run_id", took.alias("ms"))
    stats = found.groupBy("run_id").agg(
        F.count("*").alias("n"), F.min("ms").alias("min_latency_ms"), F.avg("ms").alias("avg_latency_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("p95_latency_ms"), F.max("ms").alias("max_latency_ms"),
    )
    return runs.join(stats, "run_id", "left").select(
        "run_id", "topic", F.coalesce("n", F.lit(0)).alias("n_records"), "min_latency_ms", "avg_latency_ms", "p95_latency_ms", "max_latency_ms"
    )


PUBLISH_TO_ARRIVAL_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", run_id, timestamp FROM run_records),
l AS (SELECT p.run_id, floor((epoch_us(d.timestamp) - epoch_us(p.started_at)) / 1000)::BIGINT AS ms
      FROM d JOIN producer_runs p ON p.run_id = d.run_id AND p.topic = d.topic),
s AS (SELECT run_id, count(*) AS n, min(ms) AS lo, avg(ms) AS mean, quantile_disc(ms, 0.95) AS p95, max(ms) AS hi FROM l GROUP BY run_id)
SELECT p.run_id, p.topic, coalesce(s.n, 0) AS n_records, lo AS min_latency_ms, mean AS avg_latency_ms, p95 AS p95_latency_ms, hi AS max_latency_ms
FROM producer_runs p LEFT JOIN s USING (run_id)
"""
