"""The ingestion tables and their schemas.

Each table is a Parquet file or folder ``<folder>/<name>.parquet``. Readers
select only the columns a job needs, so Spark prunes the scan; filters written
against the returned DataFrame are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message-log record schema (the shape Spark's Kafka source produces).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

WRITER_ROW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("writer", T.StringType()),
        T.StructField("sink", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("legitimate_event", T.StringType()),
        T.StructField("legitimate_event_id", T.StringType()),
    ]
)

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "writer_rows": WRITER_ROW_SCHEMA,
}

# Columns that identify one record in the log; copies sharing them are identical.
POSITION = ["topic", "partition", "offset"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """The table's path as a pattern: a stream source takes a single file only from a pattern, and a folder of parts too."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def distinct_records(spark: SparkSession, folder: str, columns: list | None = None, where=None, find=None) -> DataFrame:
    """The log with redelivered copies removed: one row per (topic, partition, offset).

    ``columns`` are column names or expressions computed per record (say a
    label or a byte length). Rows that share a position are identical copies,
    so anything computed from a row is identical across its copies, and a
    distinct over the position plus the computed columns equals a distinct
    over the position alone. Computing first keeps large message bodies out
    of the shuffle: the hash aggregate moves only the position and the small
    results, merging copies map-side. ``where`` filters rows before the
    distinct for the same reason.

    ``find`` is for a job that wants few records and finds the same for each
    copy: it turns the rows into those it wants before the distinct, so that
    copies are dropped among these and not over the whole log.
    """
    from pyspark.sql import functions as F

    df = topic_records(spark, folder)
    if where is not None:
        df = df.where(where)
    wanted = columns if columns is not None else df.columns
    keep = [F.col(c) if isinstance(c, str) else c for c in wanted if not (isinstance(c, str) and c in POSITION)]
    rows = df.select(*POSITION, *keep)
    return (find(rows) if find else rows).distinct()
