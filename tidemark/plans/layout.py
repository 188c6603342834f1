"""Layout jobs: write the log as shards, evenly sized files, or one file per group, and read it back.

Each job writes to a fresh folder in the work area (under the session's
``spark.checkpoint.dir``) and returns what it reads back from there, so the
result checks the written layout, not the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import layout
from tidemark.session import work_area
from tidemark.sources.tables import POSITION, read_table, topic_records


def shard_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log in 8 shards by producer key (all null keys together) and report shards per key."""
    recs = topic_records(spark, folder)
    out = work_area(spark, "shard_by_key")
    layout.write_sharded(recs, out, ["key"], n=8)
    back = spark.read.schema(recs.schema.add("shard", "integer")).parquet(out)
    return back.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("shard").alias("n_shards"))


SHARD_BY_KEY_SQL = "SELECT key, count(*) AS n_rows, 1::BIGINT AS n_shards FROM topic_records GROUP BY key"


def shard_feed_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Write feed lines in 16 shards by source and report shards per source."""
    lines = read_table(spark, folder, "feed_lines")
    out = work_area(spark, "shard_feed_by_source")
    layout.write_sharded(lines, out, ["source_id"], n=16)
    back = spark.read.schema(lines.schema.add("shard", "integer")).parquet(out)
    return back.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("shard").alias("n_shards"))


SHARD_FEED_BY_SOURCE_SQL = "SELECT source_id, count(*) AS n_rows, 1::BIGINT AS n_shards FROM feed_lines GROUP BY source_id"


def rebalance_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the skewed log as 8 evenly sized files and report rows, offset sum and file count."""
    recs = topic_records(spark, folder)
    out = work_area(spark, "rebalance_files")
    layout.write_rebalanced(recs, out, n=8)
    back = spark.read.parquet(out).withColumn("_file", F.input_file_name())
    return back.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("offset").cast("bigint").alias("offset_sum"),
        F.countDistinct("_file").alias("n_files"),
    )


REBALANCE_FILES_SQL = 'SELECT count(*) AS n_rows, sum("offset")::BIGINT AS offset_sum, 8::BIGINT AS n_files FROM topic_records'


def consolidate_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Write each topic's records as one file ordered by (partition, offset) and report rows and files per topic."""
    recs = topic_records(spark, folder)
    out = work_area(spark, "consolidate_per_group")
    layout.write_consolidated(recs, out, ["topic"], ["partition", "offset"])
    back = spark.read.schema(recs.schema).parquet(out).withColumn("_file", F.input_file_name())
    return back.groupBy("topic").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_file").alias("n_files"))


CONSOLIDATE_PER_GROUP_SQL = "SELECT topic, count(*) AS n_rows, 1::BIGINT AS n_files FROM topic_records GROUP BY topic"


def add_shard_to_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log in 8 shards by producer key, add a ninth, and report each key's shard before and after."""
    recs = topic_records(spark, folder)
    out = work_area(spark, "add_shard_to_layout")
    layout.write_growing(recs, out, ["key"], n=8)
    layout.add_shard(spark, out, recs.schema, ["key"], 8)
    old = layout.read_growing(spark, out, recs.schema, 8).select("key", F.col("shard").alias("old_shard"))
    new = layout.read_growing(spark, out, recs.schema, 9).select("key", F.col("shard").alias("new_shard"))
    both = old.unionByName(new, allowMissingColumns=True)
    return both.groupBy("key").agg(F.count("old_shard").alias("n_rows"), F.max("old_shard").alias("old_shard"), F.max("new_shard").alias("new_shard"))


def export_log_even_in_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Export the log in order as 8 files of even size in bytes, and report each file's rows, bytes and first position."""
    recs = topic_records(spark, folder)
    out = work_area(spark, "export_log_even_in_bytes")
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    layout.write_even_bytes(recs, out, POSITION, size, n=8)
    back = spark.read.schema(T.StructType([*recs.schema.fields, T.StructField("file", T.IntegerType())])).parquet(out)
    first = F.min(F.struct(*POSITION))
    return back.groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(size.cast("long")).alias("n_bytes"), first.alias("f")).select(
        "file", "n_rows", "n_bytes", *(F.col(f"f.{c}").alias(f"first_{c}") for c in POSITION)
    )


EXPORT_LOG_EVEN_IN_BYTES_SQL = """
WITH s AS (
  SELECT topic, partition, "offset", coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS size FROM topic_records
), b AS (
  SELECT *, coalesce(sum(size) OVER (ORDER BY topic, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(size) OVER () AS total
  FROM s
), f AS (SELECT *, CASE WHEN total = 0 THEN 0 ELSE least(7, 8 * before // total) END::INT AS file FROM b)
SELECT file, count(*) AS n_rows, sum(size)::BIGINT AS n_bytes, arg_min(topic, (topic, partition, "offset")) AS first_topic,
       arg_min(partition, (topic, partition, "offset")) AS first_partition, arg_min("offset", (topic, partition, "offset")) AS first_offset
FROM f GROUP BY file
"""
