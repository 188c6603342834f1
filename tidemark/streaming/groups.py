"""Consumer groups that read on from their stored positions, each at its own place in every log partition.

One stream of the log serves all groups. For each micro-batch, a group takes the
records at or after its next offset. What it took is written first, then the new
positions, so a group is never moved past a record that was not written, and a
repeated micro-batch writes the same records again in place of the first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import codec as ops
from tidemark.streaming.runner import run_until_caught_up
from tidemark.streaming.versions import finished_versions, following, latest_version, next_version, read_versions

PARTITION_KEY = ["group_id", "topic", "partition"]

POSITIONS = "group_id string, topic string, partition int, start_offset long, next_offset long, n_good long, n_bad long"
TAKEN = (
    "topic string, partition int, offset long, timestamp timestamp, legitimate_event string, legitimate_event_id string, "
    "raw binary, good boolean, group_id string"
)


def take_records(batch: DataFrame, positions: DataFrame) -> DataFrame:
    """Each group's unread records of ``batch``, copies once: decoded if ``good``, else with their raw bytes."""
    decoded = ops.decode_events(batch.withColumn("raw", F.col("value")), keep_bad=True)
    once = decoded.select(
        "topic", "partition", "offset", "timestamp", "legitimate_event", "legitimate_event_id",
        F.when(~F.col("ok"), F.col("raw")).alias("raw"), F.col("ok").alias("good"),
    ).distinct()
    return once.join(positions.select(*PARTITION_KEY, "next_offset"), ["topic", "partition"]).where("offset >= next_offset").drop("next_offset")


def move_positions(positions: DataFrame, taken: DataFrame) -> DataFrame:
    """``positions`` after the groups have read ``taken``."""
    read = taken.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("_next"), F.count_if("good").alias("_good"), F.count_if(~F.col("good")).alias("_bad")
    )
    added = lambda total, new: (F.col(total) + F.coalesce(new, F.lit(0))).alias(total)
    return positions.join(read, PARTITION_KEY, "left").select(
        *PARTITION_KEY, "start_offset", F.coalesce("_next", "next_offset").alias("next_offset"), added("n_good", "_good"), added("n_bad", "_bad")
    )


def store_positions(positions: DataFrame, path: str) -> None:
    positions.write.mode("overwrite").parquet(path)


def resume_groups(records: DataFrame, commits: DataFrame, root: str) -> DataFrame:
    """Let all groups read the stream ``records`` until they have caught up, and return their positions.

    At the first call under ``root``, groups start at ``committed_offset`` of
    ``commits`` (one row per group, topic and partition); later calls go on from
    the positions stored there. Records must come in order of their offsets from
    one micro-batch to the next, within one they need not. Returned are
    start_offset, next_offset, and how many records were taken since the start.
    """
    spark, table = records.sparkSession, f"{root}/positions"
    if not finished_versions(spark, table):
        offset, none = F.col("committed_offset").cast("long"), F.lit(0).cast("long")
        start = commits.select(*PARTITION_KEY, offset.alias("start_offset"), offset.alias("next_offset"), none.alias("n_good"), none.alias("n_bad"))
        store_positions(start, f"{table}/{following(None, 'start')}")

    def read_on(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        last, new = next_version(session, table, number)
        if new is None:
            return
        positions = session.read.schema(POSITIONS).parquet(f"{table}/{last}")
        take_records(batch, positions).write.mode("overwrite").partitionBy("good", "group_id").parquet(f"{root}/records/{new}")
        taken = read_versions(session, f"{root}/records", [new], TAKEN)
        store_positions(move_positions(positions, taken), f"{table}/{new}")

    run_until_caught_up(records.writeStream.foreachBatch(read_on), f"{root}/checkpoint")
    return latest_version(spark, table, POSITIONS)


def group_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)``: what all groups have taken, up to their stored positions."""
    taken = read_versions(spark, f"{root}/records", finished_versions(spark, f"{root}/positions")[1:], TAKEN)
    return taken.where("good").drop("good", "raw"), taken.where("not good").drop("good", "legitimate_event", "legitimate_event_id")
