"""File sinks: the audit log and rotated delimited text files.

``audit_log`` appends trace rows (``stage, line``) to a Parquet table
partitioned by stage, so it can be queried like any table; ``console`` is for
previews. ``rotated_file_sink`` writes plain text, one folder per (key,
segment), with rows cut into segments by the elapsed-time rotation rule.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rotation import rotation_segments
from tidemark.session import checkpointed


def audit_log(df: DataFrame, out: str, partition_by: list[str] | None = None) -> None:
    """Append ``stage, line`` rows (plus any ``partition_by`` columns) to the audit table at ``out``."""
    parts = partition_by or ["stage"]
    cols = list(dict.fromkeys(["stage", "line", *parts]))
    df.select(*cols).write.mode("append").partitionBy(*parts).parquet(out)


def has_line_break(col: str):
    return F.col(col).contains("\n") | F.col(col).contains("\r")


def is_writable(fields: list[str]) -> Column:
    """False for rows with a null field or a field holding CR or LF: they cannot be written as one text line."""
    good = F.lit(True)
    for f in fields:
        good = good & F.col(f).isNotNull() & ~has_line_break(f)
    return F.coalesce(good, F.lit(False))


def writable_rows(df: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: rows that can be written as one text line, and the others."""
    flagged = df.withColumn("_good", is_writable(fields))
    return flagged.where(F.col("_good")).drop("_good"), flagged.where(~F.col("_good")).drop("_good")


def rotated_file_sink(
    df: DataFrame,
    out: str,
    key: str,
    time: str,
    tie: str,
    period: int | str | tuple,
    sep: str = ",",
    quarantine: str | None = None,
    event: str = "legitimate_event",
    ident: str = "legitimate_event_id",
    mode: str = "append",
    folder_by: list[str] = (),
) -> None:
    """Write ``event + sep + id`` lines under ``out/[<folder_by>=.../]<key>=<k>/segment=<s>/``.

    ``period`` is milliseconds or a per-row period column; ``sep`` a string or
    the name of a per-row delimiter column. Rows with a null field or a line
    break go to ``quarantine`` (Parquet) instead of the text files.
    """
    good, bad = writable_rows(df, [event, ident])
    if quarantine:
        bad.write.mode("append").parquet(quarantine)
    seg = rotation_segments(good, key, time, tie, period)
    delim = F.col(sep) if isinstance(sep, str) and sep in df.columns else F.lit(sep)
    text = seg.select(*folder_by, key, "segment", F.concat(F.col(event), delim, F.col(ident)).alias("value"))
    # already partitioned by key; each task writes its keys' segment folders directly
    text.write.mode(mode).partitionBy(*folder_by, key, "segment").text(out)


# Spark's way of writing column values as folder names.
ESCAPES = {ord(c): f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), "\x7f", *"\"#%'*/:=?\\{[]^"]}
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def folder_name(column: str, value) -> str:
    return f"{column}={NO_VALUE if value in (None, '') else str(value).translate(ESCAPES)}"


def disk_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of a disk, local or mounted; None if it is in another store."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_on_disk(lines: DataFrame, disk: str, name: str) -> None:
    """Write each ``value`` as a line of the file ``<disk>/<path>/writer=<writer>/segment=<segment>/<name>``.

    Tasks write the files themselves: for every file that Hadoop makes on a disk
    it starts processes that set permissions, which takes far longer than
    writing a short file. A file appears when it is complete, and writing it
    again replaces it, so a repeated task or micro-batch changes nothing.
    """
    keys = ["path", "writer", "segment"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        files = 0
        for (path, writer, segment), own in groupby(rows, itemgetter(0, 1, 2)):
            folder = os.path.join(disk, path.strip("/"), folder_name("writer", writer), folder_name("segment", segment))
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{name}-{uuid.uuid4().hex}"
            with open(unfinished, "wb") as file:
                file.writelines(row[3] + b"\n" for row in own)
            os.replace(unfinished, f"{folder}/{name}")
            files += 1
        yield pa.RecordBatch.from_arrays([pa.array([files])], ["files"])

    # an explicit count, as short lines take long to write: their exchange must not be coalesced into a few tasks
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = lines.select(*keys, F.col("value").cast("binary")).repartition(n, *keys).sortWithinPartitions(*keys)
    laid.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def read_from_disk(spark: SparkSession, disk: str, folders: list[str]) -> DataFrame:
    """The lines of all files in ``disk/<folder>=.../``, with the folders' values as text: one task lists, many read."""

    def below(folder: str, names: list[str]) -> Iterator[str]:
        if not names:
            yield folder
            return
        for entry in os.scandir(folder):
            if entry.name.startswith(f"{names[0]}="):
                yield from below(entry.path, names[1:])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            for part in batched(below(disk, folders) if os.path.isdir(disk) else (), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.string())], ["folder"])

    def lines_in(folder: str) -> Iterator[tuple]:
        values = [name.split("=", 1)[1] for name in folder.split("/")[-len(folders):]]
        values = [None if v == NO_VALUE else unquote(v) for v in values]
        for name in os.listdir(folder):
            if not name.startswith((".", "_")):
                with open(f"{folder}/{name}", "rb") as file:
                    yield from ((*values, line.removesuffix(b"\n")) for line in file)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = chain.from_iterable(batch.column(0).to_pylist() for batch in batches)
        for part in batched(chain.from_iterable(map(lines_in, found)), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], [*folders, "value"])

    types = [*[pa.string()] * len(folders), pa.binary()]
    listed = checkpointed(spark.range(0, 1, 1, 1).mapInArrow(find, "folder string").repartition(4 * spark.sparkContext.defaultParallelism))
    return listed.mapInArrow(read, ", ".join([*(f"`{c}` string" for c in folders), "value binary"])).withColumn("value", F.col("value").cast("string"))


def read_rotated(spark, path: str, folders: list[str]) -> DataFrame:
    """Read rotated text back as ``*folders, segment, value``; folder values are taken as text, never guessed.

    Each task lists many folders: one task per folder takes longer than its listing.
    """
    disk = disk_folder(spark, path)
    if disk and not os.path.exists(f"{disk}/_spark_metadata"):  # that names the files which count
        back = read_from_disk(spark, disk, [*folders, "segment"])
        return back.select(*folders, F.col("segment").cast("bigint").alias("segment"), "value")
    settings = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        back = spark.read.text(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    if "segment" not in back.columns:  # nothing was written
        back = back.withColumns({c: F.lit(None).cast("string") for c in [*folders, "segment"]})
    return back.select(*folders, F.col("segment").cast("bigint").alias("segment"), "value")
