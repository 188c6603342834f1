"""The event archive: good messages of the log and the feeds by day, loaded so that nothing enters twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codec as C
from tidemark.functions.timeutil import utc_date
from tidemark.operators.layout import by_shard
from tidemark.plans import duck as D
from tidemark.session import work_area
from tidemark.sources.tables import read_table

# What tells one archived event from another; ``entry`` is a log position or the digest of a feed line.
IDENTITY = ["day", "origin", "source", "event_time", "entry"]


def archive_entries(origin: str, rows: DataFrame, source: str, time: str, content: str, entry) -> DataFrame:
    """Rows of a log or feed in the archive's columns, with ``ok`` and the raw content of those that cannot be parsed."""
    text = C.raw_text(content)
    event, event_id = C.parsed_fields(text, True)
    return rows.select(
        utc_date(time).alias("day"), F.lit(origin).alias("origin"), F.col(source).cast("string").alias("source"),
        F.col(time).alias("event_time"), entry.alias("entry"), C.line_ok(text).alias("ok"),
        event.alias("legitimate_event"), event_id.alias("legitimate_event_id"),
        F.when(~C.line_ok(text), F.col(content).cast("binary")).alias("raw"),
    )


def is_new(rows: DataFrame, path: str) -> bool:
    """Whether the table at ``path``, kept by day, holds nothing yet; a missing one is made for ``rows``."""
    rows.limit(0).write.mode("append").partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).isEmpty()


def add_new(rows: DataFrame, path: str, days: list) -> DataFrame:
    """Append the rows that the table at ``path``, kept by day, lacks; return the table.

    Only ``days`` of the table are read: all those that it may share with ``rows``.
    """
    table = rows.sparkSession.read.schema(rows.schema)
    known = table.parquet(path).where(F.col("day").isin(days)).select(IDENTITY)
    fresh = rows.distinct().join(known, IDENTITY, "left_anti")
    by_shard(fresh, "day").write.mode("append").partitionBy("day").parquet(path)
    return table.parquet(path)


def load_archive(records: DataFrame, lines: DataFrame, base: str) -> DataFrame:
    """Load log records and feed lines into the archive under ``base`` and return its events.

    Bad ones go to a quarantine beside it, with their raw content. Late data
    lands in its own day, and loading rows again adds nothing.
    """
    position = F.concat_ws(":", "partition", "offset")
    digest = F.coalesce(F.sha2(F.col("line").cast("binary"), 256), F.lit("null"))
    rows = archive_entries("topic", records, "topic", "timestamp", "value", position).unionByName(
        archive_entries("feed", lines, "source_id", "emitted_at", "line", digest)
    )
    bad = rows.where(~F.col("ok")).select(*IDENTITY, "raw")
    good = rows.where("ok").select(*IDENTITY, "legitimate_event", "legitimate_event_id")
    quarantine, events = f"{base}/quarantine", f"{base}/events"
    new = [is_new(bad, quarantine), is_new(good, events)]
    # One look at the times alone tells both tables' days; at most one date per day of the archive goes through the driver.
    days = [] if all(new) else [r.day for r in rows.select("day").distinct().collect()]
    add_new(bad, quarantine, days)
    return add_new(good, events, days)


def event_archive_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All good records and lines, loaded into the archive and read back."""
    base = out or work_area(spark, "event_archive_by_day")
    events = load_archive(read_table(spark, folder, "topic_records"), read_table(spark, folder, "feed_lines"), base)
    return events.select("day", "origin", "source", "event_time", "legitimate_event", "legitimate_event_id")


EVENT_ARCHIVE_BY_DAY_SQL = f"""
SELECT timestamp::DATE AS day, 'topic' AS origin, topic AS source, timestamp AS event_time,
       label AS legitimate_event, id_text AS legitimate_event_id
FROM {D.decoded_records_sql('topic, partition, "offset", timestamp, value')} WHERE ok
UNION ALL
SELECT emitted_at::DATE, 'feed', source_id::VARCHAR, emitted_at, {D.label_sql('line')}, {D.id_text_sql('line')}
FROM (SELECT DISTINCT source_id, emitted_at, line FROM feed_lines) WHERE {D.ok_sql('line')}
"""
