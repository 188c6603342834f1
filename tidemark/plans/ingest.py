"""Batch ingest pipelines: decode, screen, trace and log.

- ``audit_log_table``: trace lines of two stages appended to one audit table
  partitioned by stage.
- ``keyed_feed_ingest``: parallel line feeds merged, parsed, sharded on both
  parsed fields so equal pairs meet in one shard, traced and logged.
- ``quarantine_ingest``: decoded records split into a good events table and a
  quarantine holding the raw bytes, so a bad message never stops ingest.

Every step is a projection, a filter or a partitioned write; the only shuffle
is the shard exchange of the keyed pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import codec as ops
from tidemark.operators.layout import by_shard, shard_column
from tidemark.plans import duck as D
from tidemark.session import work_area
from tidemark.sources import sinks
from tidemark.sources.search import index_log, search_log
from tidemark.sources.tables import read_table, topic_records

TRACE = "trace: "


def audit_log_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append trace lines of writer rows (stage "write") and ok feed lines (stage "feed") to an audit table."""
    log = out or work_area(spark, "audit_log_table")
    rows = read_table(spark, folder, "writer_rows")
    sinks.audit_log(ops.trace_lines(rows, "write", TRACE), log)
    feeds = ops.parse_lines(read_table(spark, folder, "feed_lines"), "line")
    sinks.audit_log(ops.trace_lines(feeds, "feed", TRACE), log)
    return spark.read.schema("line string, stage string").parquet(log).select("stage", "line")


AUDIT_LOG_TABLE_SQL = f"""
SELECT 'write' AS stage,
       'trace: [' || coalesce(legitimate_event, 'null') || ', ' || coalesce(legitimate_event_id, 'null') || ']' AS line
FROM writer_rows
UNION ALL
SELECT 'feed' AS stage, 'trace: [' || {D.label_sql('line')} || ', ' || {D.id_text_sql('line')} || ']' AS line
FROM feed_lines WHERE {D.ok_sql('line')}
"""


def keyed_pipeline(feeds: list[DataFrame], out: str, quarantine: str | None = None, n: int = 8, stage: str = "keyed") -> None:
    """Merge line feeds, quarantine bad lines, parse, shard on both fields, trace and append to the audit log.

    Rows with an equal (legitimate_event, legitimate_event_id) pair land in the
    same shard whichever feed they came from. Each shard folder is written by
    as many tasks as its size asks for, so a hot pair does not serialise the
    write.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    good, bad = ops.split_malformed(merged, "line")
    bad.write.mode("append").parquet(quarantine or f"{out.rstrip('/')}_quarantine")
    parsed = ops.parse_lines(good, "line")
    traced = ops.trace_lines(parsed, stage, TRACE).withColumn("shard", shard_column(["legitimate_event", "legitimate_event_id"], n))
    cols = ["shard", "stage", "line", "legitimate_event", "legitimate_event_id"]
    by_shard(traced.select(*cols)).write.mode("append").partitionBy("shard").parquet(out)


def keyed_feed_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the keyed pipeline over all feeds (each source is one feed) and read the audit log back."""
    base = out or work_area(spark, "keyed_feed_ingest")
    lines = read_table(spark, folder, "feed_lines")
    keyed_pipeline([lines], f"{base}/audit", f"{base}/quarantine", n=8)
    back = spark.read.schema(
        "stage string, line string, legitimate_event string, legitimate_event_id string, shard int"
    ).parquet(f"{base}/audit")
    return back.select("shard", "stage", "line", "legitimate_event", "legitimate_event_id")


def quarantine_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` decoded records; bad rows keep the raw value bytes, good rows carry the two fields."""
    decoded = ops.decode_events(records, "value", keep_bad=True)
    good = decoded.where("ok").drop("value")
    bad = decoded.where(~F.col("ok")).withColumnRenamed("value", "raw").drop("legitimate_event", "legitimate_event_id")
    return good, bad


def quarantine_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write good records to an events table and bad ones, with raw bytes, to a quarantine; read both back."""
    base = out or work_area(spark, "quarantine_ingest")
    recs = topic_records(spark, folder).select("topic", "partition", "offset", "value")
    good, bad = quarantine_split(recs)
    good.write.mode("errorifexists").parquet(f"{base}/events")
    bad.write.mode("errorifexists").parquet(f"{base}/quarantine")
    g = spark.read.parquet(f"{base}/events").select(
        "topic", "partition", "offset", "ok", "legitimate_event", "legitimate_event_id", F.lit(None).cast("binary").alias("raw")
    )
    b = spark.read.parquet(f"{base}/quarantine").select(
        "topic", "partition", "offset", "ok",
        F.lit(None).cast("string").alias("legitimate_event"), F.lit(None).cast("string").alias("legitimate_event_id"), "raw",
    )
    return g.unionByName(b)


QUARANTINE_INGEST_SQL = f"""
SELECT topic, partition, "offset", ok,
       CASE WHEN ok THEN label END AS legitimate_event, CASE WHEN ok THEN id_text END AS legitimate_event_id,
       CASE WHEN ok THEN NULL ELSE value END AS raw
FROM {D.decoded_records_sql('topic, partition, "offset", value', distinct=False)}
"""


SEARCHES = ("illegitimate 0", "legitimate 4711", "событие 17", "quartz tundra")
LINES_PER_FILE = 1_000_000


def search_audit_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the log's trace lines with a word filter for each file, and find the lines that hold all words of each search."""
    base = out or work_area(spark, "search_audit_log")
    lines = ops.trace_lines(ops.decode_events(topic_records(spark, folder)), "ingest", TRACE).select("line")
    lines.write.option("maxRecordsPerFile", LINES_PER_FILE).parquet(f"{base}/log")
    index_log(spark, f"{base}/log", f"{base}/index")
    return search_log(spark, f"{base}/log", f"{base}/index", list(SEARCHES))


SEARCH_AUDIT_LOG_SQL = f"""
WITH l AS (
  SELECT 'trace: [' || label || ', ' || id_text || ']' AS line FROM {D.decoded_records_sql('topic, partition, "offset", value', distinct=False)} WHERE ok
), w AS (SELECT line, regexp_extract_all(line, '[^ \\t\\r\\n,:\\[\\]]+') AS words FROM l)
SELECT s.search, w.line FROM w, (SELECT unnest({list(SEARCHES)}) AS search) s WHERE list_has_all(w.words, string_split(s.search, ' '))
"""
