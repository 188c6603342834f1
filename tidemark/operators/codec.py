"""Stateless transforms for the wire format, for batch and streaming DataFrames.

Every transform here is a projection or a filter built from Spark SQL
functions: no Python runs on executors and no exchange is added, so each one
fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codec as C


def label_every_nth(df: DataFrame, id_col: str = "event_id", every: int = C.DEFAULT_EVERY, out: str = "label") -> DataFrame:
    """Add ``label``: "illegitimate" when ``id_col`` is a multiple of ``every``, else "legitimate". Drops nothing."""
    if every < 1:
        raise ValueError("every must be at least 1")
    return df.withColumn(out, C.label_for(id_col, every))


def encode_events(df: DataFrame, id_col: str = "event_id", every: int = C.DEFAULT_EVERY, out: str = "value") -> DataFrame:
    """Add the wire text of each numbered event as ``out`` (a string; cast to binary to publish)."""
    if every < 1:
        raise ValueError("every must be at least 1")
    return df.withColumn(out, C.wire_text(id_col, every))


def generate_events(spark: SparkSession, n: int = 5000, every: int = C.DEFAULT_EVERY) -> DataFrame:
    """``n`` numbered, labelled messages ``id, value`` as one producer run writes them."""
    return encode_events(spark.range(n), "id", every)


def decode_events(df: DataFrame, col: str = "value", keep_bad: bool = False) -> DataFrame:
    """Decode UTF-8 bytes in ``col`` into ``legitimate_event`` and ``legitimate_event_id``.

    Invalid bytes become U+FFFD. Rows that are not ok (null, no tab followed by a
    non-tab character) are dropped, unless ``keep_bad`` is set, in which case they
    stay with ``ok`` false and null fields. Only the two short fields are
    repaired, never the whole message.
    """
    return _parse(df, C.raw_text(col), keep_bad, repair=True)


def parse_lines(df: DataFrame, col: str = "value", keep_bad: bool = False) -> DataFrame:
    """Split a text column at tabs into ``legitimate_event`` (before the first tab) and
    ``legitimate_event_id`` (up to the next tab); later parts are ignored, nothing is trimmed."""
    return _parse(df, F.col(col), keep_bad, repair=False)


def _parse(df: DataFrame, text: Column, keep_bad: bool, repair: bool) -> DataFrame:
    ok = C.line_ok(text)
    label, ident = C.event_label(text, repair), C.event_id_text(text, repair)
    if keep_bad:
        out = df.withColumn("ok", ok)
        return out.withColumn("legitimate_event", F.when(F.col("ok"), label)).withColumn(
            "legitimate_event_id", F.when(F.col("ok"), ident)
        )
    return df.where(ok).withColumn("legitimate_event", label).withColumn("legitimate_event_id", ident)


def flag_malformed(df: DataFrame, col: str = "value", out: str = "ok") -> DataFrame:
    """Add ``ok``: true exactly when some tab in ``col`` is followed by a non-tab character."""
    return df.withColumn(out, C.line_ok(col))


def split_malformed(df: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: rows that parse and rows that would break parsing. Together they are the input."""
    flagged = flag_malformed(df, col, "_ok")
    return flagged.where(F.col("_ok")).drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def format_pair(df: DataFrame, sep: str = ",", out: str = "pair", event: str = "legitimate_event", ident: str = "legitimate_event_id") -> DataFrame:
    """Add the debug pair ``event + sep + id`` (no quoting or trimming; null if a field is null)."""
    return df.withColumn(out, C.pair_text(event, ident, sep))


def trace_lines(df: DataFrame, stage: str, prefix: str = "trace: ", event: str = "legitimate_event", ident: str = "legitimate_event_id") -> DataFrame:
    """Add ``stage`` and ``line = prefix + "[" + event + ", " + id + "]"`` (null fields print as null)."""
    return df.withColumn("stage", F.lit(stage)).withColumn("line", C.trace_text(event, ident, prefix))
