"""Jobs over rows handed to rotating file writers (``writer_rows``) and their sink settings.

Rotation jobs apply the elapsed-time rule per writer (see
``tidemark.operators.rotation``); ``ms`` is the row time in whole epoch
milliseconds, rounded down, and equal times are ordered by ``row_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timeutil as TU
from tidemark.operators import codec as ops
from tidemark.operators.ordered import ordered_scan
from tidemark.operators.rotation import period_ms_column, rotation_segments as rotate
from tidemark.session import work_area
from tidemark.sources import sinks
from tidemark.sources.tables import read_table
from tidemark.sources.topics import ParquetTopic

DAY_MS = 86_400_000


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "writer_rows")


def format_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The comma-joined debug pair of each row's two fields, unquoted and untrimmed."""
    return ops.format_pair(_rows(spark, folder), ",").select("row_id", "pair")


FORMAT_PAIR_SQL = "SELECT row_id, legitimate_event || ',' || legitimate_event_id AS pair FROM writer_rows"


def trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One diagnostic line per row for the "write" stage, in the bracketed trace form."""
    return ops.trace_lines(_rows(spark, folder), "write", "trace: ").select("row_id", "stage", "line")


TRACE_LINES_SQL = """
SELECT row_id, 'write' AS stage,
       'trace: [' || coalesce(legitimate_event, 'null') || ', ' || coalesce(legitimate_event_id, 'null') || ']' AS line
FROM writer_rows
"""


def writer_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle stretches longer than a day per writer, during which a time-based rotation cannot fire."""
    rows = _rows(spark, folder).select("writer", "ts", "row_id")
    nb = ordered_scan(rows, ["writer"], ["ts", "row_id"], carry=["ts"])
    gaps = nb.where(TU.diff_us("ts", "prev_ts") > TU.MICROS_PER_DAY)
    return gaps.select("writer", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), TU.diff_ms("ts", "prev_ts").alias("gap_ms"))


WRITER_IDLE_GAPS_SQL = """
WITH n AS (SELECT writer, ts, lag(ts) OVER (PARTITION BY writer ORDER BY ts, row_id) AS prev FROM writer_rows)
SELECT writer, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) // 1000 AS gap_ms
FROM n WHERE epoch_us(ts) - epoch_us(prev) > 86400000000
"""

def _rotation_cte(src: str = "SELECT *, 86400000::BIGINT AS period_ms FROM writer_rows") -> str:
    """DuckDB reference for rotation in (ms, row_id) order, walked row by row over ``src``."""
    return f"""
WITH RECURSIVE o AS (
  SELECT row_id, writer, ts, period_ms, epoch_us(ts) // 1000 AS ms,
         row_number() OVER (PARTITION BY writer ORDER BY epoch_us(ts) // 1000, row_id) AS rn
  FROM ({src})
), r AS (
  SELECT writer, rn, row_id, ms AS anchor, 0::BIGINT AS segment, false AS closes FROM o WHERE rn = 1
  UNION ALL
  SELECT o.writer, o.rn, o.row_id,
         CASE WHEN o.ms - r.anchor >= o.period_ms THEN o.ms ELSE r.anchor END,
         r.segment + CASE WHEN r.closes THEN 1 ELSE 0 END,
         o.ms - r.anchor >= o.period_ms
  FROM r JOIN o ON o.writer = r.writer AND o.rn = r.rn + 1
)"""


_ROTATION_CTE = _rotation_cte()

# Sink settings with the period in ms (32-bit float product, cut to an integer); unusable periods are null.
SINK_PERIODS_SQL = """
SELECT sink, delimiter, CASE WHEN p >= 1 THEN p END AS period_ms FROM (
  SELECT sink, delimiter, trunc(period_count::FLOAT * (CASE upper(trim(unit))
      WHEN 'SECONDS' THEN 1000 WHEN 'MINUTES' THEN 60000 WHEN 'HOURS' THEN 3600000 WHEN 'DAYS' THEN 86400000 END)::FLOAT)::BIGINT AS p
  FROM rotation_policies)
"""


def rotation_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cut each writer's rows into one-day segments by time elapsed since the last cut."""
    rows = _rows(spark, folder).select("row_id", "writer", "ts")
    return rotate(rows, "writer", "ts", "row_id", DAY_MS).select("row_id", "writer", "segment", "closes")


ROTATION_SEGMENTS_SQL = _ROTATION_CTE + "\nSELECT row_id, writer, segment, closes FROM r"


def rotation_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per writer and one-day segment: rows, first and last time, and whether the segment was closed."""
    rows = _rows(spark, folder).select("row_id", "writer", "ts")
    seg = rotate(rows, "writer", "ts", "row_id", DAY_MS)
    return seg.groupBy("writer", "segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.col("closes").cast("int")).cast("boolean").alias("closed"),
    )


ROTATION_SEGMENT_SUMMARY_SQL = _ROTATION_CTE + """
SELECT r.writer, r.segment, count(*) AS n_rows, min(w.ts) AS first_ts, max(w.ts) AS last_ts, bool_or(r.closes) AS closed
FROM r JOIN writer_rows w USING (row_id) GROUP BY r.writer, r.segment
"""


def _with_sink_periods(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Attach each row's sink period (ms) and delimiter; rows of rejected sinks are dropped.

    The sink settings are a small dimension table (one row per sink); the join
    is left to adaptive execution, which broadcasts it when measured small.
    """
    pol = read_table(spark, folder, "rotation_policies").select(
        "sink", period_ms_column("period_count", "unit").alias("period_ms"), "delimiter", "path"
    )
    return rows.join(pol.where(F.col("period_ms").isNotNull()), "sink")


def rotation_by_sink_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Rotation segments with each writer's sink period; sinks with an unusable period give no rows."""
    rows = _with_sink_periods(spark, folder, _rows(spark, folder).select("row_id", "writer", "sink", "ts"))
    seg = rotate(rows, "writer", "ts", "row_id", "period_ms")
    return seg.select("row_id", "writer", "sink", "period_ms", "segment", "closes")


ROTATION_BY_SINK_POLICY_SQL = _rotation_cte(
    f"SELECT w.*, p.period_ms FROM writer_rows w JOIN ({SINK_PERIODS_SQL}) p USING (sink) WHERE p.period_ms IS NOT NULL"
) + """
SELECT r.row_id, r.writer, w.sink, o.period_ms, r.segment, r.closes
FROM r JOIN writer_rows w USING (row_id) JOIN o USING (row_id)
"""


def rotated_event_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each writer's rows as delimited text, one folder per writer and segment, and read them back.

    Each sink's period, delimiter and path come from its settings (a short
    table); rows with a null field or a line break are quarantined. The lines are
    laid out by path first, so that each path's write reads only its own. Files land
    under ``<out>/files/<path of the sink>/writer=<writer>/segment=<n>/``.
    """
    base = out or work_area(spark, "rotated_event_files")
    rows = _with_sink_periods(spark, folder, _rows(spark, folder))
    good, bad = sinks.writable_rows(rows, ["legitimate_event", "legitimate_event_id"])
    bad.write.parquet(f"{base}/quarantine")
    line = F.concat("legitimate_event", "delimiter", "legitimate_event_id").alias("value")
    rotate(good, "writer", "ts", "row_id", "period_ms").select("path", "writer", "segment", line).write.partitionBy("path").parquet(f"{base}/lines")
    lines = spark.read.schema("writer string, segment long, value string, path string").parquet(f"{base}/lines")
    paths = [r.path for r in read_table(spark, folder, "rotation_policies").select("path").distinct().collect()]
    disk = sinks.disk_folder(spark, f"{base}/files")
    if disk:
        sinks.write_on_disk(lines, disk, "lines.txt")
    written = []
    for path in paths:
        target = f"{base}/files/{path.strip('/')}"
        if not disk:
            lines.where(F.col("path") == path).select("writer", "segment", "value").write.partitionBy("writer", "segment").text(target)
        written.append(sinks.read_rotated(spark, target, ["writer"]))
    return reduce(DataFrame.unionAll, written) if written else lines.select("writer", "segment", "value")


ROTATED_EVENT_FILES_SQL = _rotation_cte(
    f"""SELECT w.*, p.period_ms, p.delimiter FROM writer_rows w JOIN ({SINK_PERIODS_SQL}) p USING (sink)
    WHERE p.period_ms IS NOT NULL AND legitimate_event IS NOT NULL AND legitimate_event_id IS NOT NULL
      AND NOT regexp_matches(legitimate_event || legitimate_event_id, '[\\r\\n]')"""
) + """
SELECT r.writer, r.segment, w.legitimate_event || p.delimiter || w.legitimate_event_id AS value
FROM r JOIN writer_rows w USING (row_id) JOIN (""" + SINK_PERIODS_SQL + """) p ON p.sink = w.sink
"""


def topic_publish_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish decoded writer rows back to a topic as keyless wire text (acks 1) and read the topic back."""
    rows = _rows(spark, folder).where(F.col("legitimate_event").isNotNull() & F.col("legitimate_event_id").isNotNull())
    msgs = rows.select("row_id", F.concat("legitimate_event", F.lit("\t"), "legitimate_event_id").alias("value"))
    topic = ParquetTopic(path=out or work_area(spark, "topic_publish_roundtrip"), name="writer-events")
    topic.publish(msgs)
    back = spark.read.parquet(topic.path)
    return back.select("row_id", "key", "value")


TOPIC_PUBLISH_ROUNDTRIP_SQL = """
SELECT row_id, NULL::BLOB AS key, encode(legitimate_event || chr(9) || legitimate_event_id) AS value
FROM writer_rows WHERE legitimate_event IS NOT NULL AND legitimate_event_id IS NOT NULL
"""
