"""A clean copy of the record log: without redelivered copies and gaps, with every group's position translated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import ordered_scan
from tidemark.plans.consumers import PARTITION_KEY, POSITIONS_SQL, latest_positions
from tidemark.plans.duck import distinct_records_sql
from tidemark.session import work_area
from tidemark.sources.tables import POSITION, RECORD_SCHEMA, read_table, topic_records
from tidemark.streaming.versions import add_version, finished_versions, following, latest_version, read_versions

# How far each partition has been mirrored: the last old offset, and the mirror's next one.
ENDS = "topic string, partition int, last_offset long, next_offset long"


def mirror_log(records: DataFrame, base: str) -> DataFrame:
    """Append the records after the mirror's end to ``base/log``, each once and renumbered without gaps; return the whole mirror.

    Records already mirrored keep their offsets, so doing it again adds nothing.
    The ends are written last, and records count only with them.
    """
    spark, ends = records.sparkSession, f"{base}/ends"
    done, before = finished_versions(spark, ends), latest_version(spark, ends, ENDS)
    name = following(done[-1] if done else None, "load")
    new = records.join(before, ["topic", "partition"], "left").where("last_offset is null or offset > last_offset")
    numbered = ordered_scan(new.dropDuplicates(POSITION), ["topic", "partition"], ["offset"], seq="_seq")
    moved = numbered.withColumn("offset", F.col("_seq") + F.coalesce("next_offset", F.lit(0)))
    moved.select(*RECORD_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{base}/log/{name}")

    added = new.select(*POSITION).distinct().groupBy("topic", "partition").agg(F.max("offset").alias("_last"), F.count(F.lit(1)).alias("_n"))
    add_version(before.join(added, ["topic", "partition"], "full").select(
        "topic", "partition", F.coalesce("_last", "last_offset").alias("last_offset"),
        (F.coalesce("next_offset", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("next_offset"),
    ), ends)
    return read_versions(spark, f"{base}/log", finished_versions(spark, ends), RECORD_SCHEMA)


def translated_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``positions`` with ``mirror_offset``: how many distinct records of the partition have a smaller offset.

    Positions become marker rows among the records, which one ordered pass then counts.
    """
    rows = records.select(*POSITION).distinct().withColumns({"_kind": F.lit(1), "group_id": F.lit(None).cast("string")})
    marks = positions.select("topic", "partition", F.col("committed_offset").cast("long").alias("offset"), F.lit(0).alias("_kind"), "group_id")
    counted = ordered_scan(rows.unionByName(marks), ["topic", "partition"], ["offset", "_kind"], running_sum=("_kind", "_smaller"))
    return counted.where("_kind = 0").select(*PARTITION_KEY, F.col("offset").alias("committed_offset"), F.col("_smaller").cast("long").alias("mirror_offset"))


def mirror_log_with_positions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mirror the log, and store where each consumer group goes on reading in the mirror."""
    base = out or work_area(spark, "mirror_log_with_positions")
    records = topic_records(spark, folder)
    mirror_log(records, base)
    return add_version(translated_positions(records, latest_positions(read_table(spark, folder, "consumer_commits"))), f"{base}/positions")


MIRROR_LOG_WITH_POSITIONS_SQL = f"""
WITH p AS ({POSITIONS_SQL})
SELECT p.group_id, p.topic, p.partition, p.committed_offset, count(r."offset") AS mirror_offset
FROM p LEFT JOIN {distinct_records_sql('topic, partition, "offset"')} r
  ON r.topic = p.topic AND r.partition = p.partition AND r."offset" < p.committed_offset
GROUP BY p.group_id, p.topic, p.partition, p.committed_offset
"""
