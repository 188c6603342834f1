"""Windowed counts on the live record stream.

- ``hourly_label_counts`` / ``hourly_malformed_counts``: per-topic hourly
  counts kept in checkpointed state with no lateness cut-off: a late record
  updates its (old) hour. Redelivered copies are dropped first, on the log
  position, with intervals of offsets in state (``dedup_positions``). Each
  micro-batch writes only the windows it changed (update mode), once per
  batch id, so a replay rewrites nothing; readers take the newest row per
  window.
- ``late_drop_window_counts``: ten-minute label counts with a one-hour
  watermark; records more than an hour behind the latest time seen are
  dropped. Copies of a record share its time, so the state that drops them
  is cleared by the watermark too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import codec as C
from tidemark.functions.timeutil import MICROS_PER_HOUR, truncate_us
from tidemark.sources.tables import POSITION
from tidemark.streaming.ingest import dedup_positions


def _decoded(records: DataFrame) -> DataFrame:
    """Position, time, ``ok`` and ``label`` of each record: message bodies go no further."""
    text = C.raw_text("value")
    return records.select(*POSITION, "timestamp", C.line_ok(text).alias("ok"), C.event_label(text, True).alias("label"))


def hourly_label_counts(records: DataFrame) -> DataFrame:
    """``topic, window_start, label, n`` over distinct ok records, updated as records arrive."""
    dec = dedup_positions(_decoded(records)).where("ok")
    return dec.groupBy("topic", truncate_us("timestamp", MICROS_PER_HOUR).alias("window_start"), "label").agg(
        F.count(F.lit(1)).alias("n")
    )


def hourly_malformed_counts(records: DataFrame) -> DataFrame:
    """``topic, window_start, n_records, n_bad`` over distinct records."""
    dec = dedup_positions(_decoded(records).drop("label"))
    return dec.groupBy("topic", truncate_us("timestamp", MICROS_PER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(~F.col("ok"), 1)).alias("n_bad")
    )


def late_drop_window_counts(records: DataFrame, window: str = "10 minutes", lateness: str = "1 hour") -> DataFrame:
    """``topic, window_start, window_end, label, n`` with records later than ``lateness`` dropped."""
    once = _decoded(records).withWatermark("timestamp", lateness).dropDuplicates([*POSITION, "timestamp"])
    dec = once.where("ok")
    counted = dec.groupBy("topic", F.window("timestamp", window).alias("w"), "label").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "label", "n")
