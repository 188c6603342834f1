"""Running streaming queries to completion and writing micro-batches idempotently.

``run_until_caught_up`` starts a query with ``trigger(availableNow=True)``:
it processes everything available at start, in as many micro-batches as the
source's rate limits allow, records progress in the checkpoint, and stops.
Rerunning it on the same checkpoint resumes from the stored position, which
is how a scheduled job consumes a topic incrementally.

``batch_folder`` gives each micro-batch of each query its own output folder and
``write_batch_once`` fills it once: a folder whose write completed (it holds
``_SUCCESS``) is left alone when the batch is replayed after a failure, and
only an unfinished attempt of that same batch is replaced. A replayed batch
has the same input offsets and so the same rows, which keeps ``foreachBatch``
writes exactly-once even with several outputs per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None):
    """Start ``writer`` on ``checkpoint`` with an available-now trigger and wait until it stops."""
    return wait_until_caught_up(start_catching_up(writer, checkpoint), timeout_s)


def start_catching_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def wait_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def query_id(spark) -> str:
    """The id of the streaming query whose ``foreachBatch`` runs now; it belongs to the checkpoint and outlives restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_folder(root: str, batch_id: int, query: str, partitions: dict[str, str] | None = None) -> str:
    """``root/[k=v/...]query=<id>/batch=<number>``: one folder per streaming query and micro-batch (and partition values).

    Batch numbers start at 0 for each query, so several consumers, or a new one
    after a lost checkpoint, never meet in a folder.
    """
    parts = "".join(f"{k}={v}/" for k, v in (partitions or {}).items())
    return f"{root.rstrip('/')}/{parts}query={query}/batch={batch_id:012d}"


def completed(spark, path: str) -> bool:
    """True when a write to ``path`` finished (Spark's committer left ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def write_batch_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch's output folder, unless an earlier attempt of the batch completed it."""
    if completed(df.sparkSession, path):
        return
    # whatever is there is this batch's own unfinished attempt
    df.write.mode("overwrite").format(fmt).save(path)


def write_batch(df: DataFrame, root: str, batch_id: int, partitions: dict[str, str] | None = None, fmt: str = "parquet") -> None:
    """Write this micro-batch's folder under ``root`` once (idempotent on replay)."""
    write_batch_once(df, batch_folder(root, batch_id, query_id(df.sparkSession), partitions), fmt)


# Update-mode outputs write a snapshot of the newest rows after every this many micro-batches.
COMPACT_EVERY = 20


def _completed_ids(spark, root: str, prefix: str) -> list[int]:
    """Ids of the completed ``<prefix><id>`` folders under ``root``, ascending."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and completed(spark, f"{root.rstrip('/')}/{n}"))


def latest_rows_per_key(spark, root: str, key: list[str], schema, upto: int | None = None) -> DataFrame:
    """The newest row of each ``key`` over the completed folders under ``root`` (micro-batches up to ``upto``).

    Update-mode outputs write only the rows a micro-batch changed
    (``batch=<id>``), and every ``COMPACT_EVERY`` batches a snapshot of the
    newest rows so far (``base=<id>``). The table is, per key, the row of the
    greatest batch id among the latest snapshot and the batches after it, so
    a read never goes back further than one snapshot. Folder names are listed
    on the driver; the rows are reduced per key on the cluster.
    """
    root = root.rstrip("/")
    bases = [i for i in _completed_ids(spark, root, "base=") if upto is None or i <= upto]
    start = bases[-1] if bases else -1
    batches = [i for i in _completed_ids(spark, root, "batch=") if i > start and (upto is None or i <= upto)]
    parts = []
    if bases:
        parts.append(spark.read.schema(schema).parquet(f"{root}/base={start:012d}").withColumn("_batch", F.lit(start).cast("bigint")))
    if batches:
        paths = [f"{root}/batch={i:012d}" for i in batches]
        rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        parts.append(rows.withColumn("_batch", F.col("batch").cast("bigint")).drop("batch"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in schema.fieldNames() if c not in key]
    newest = F.max_by(F.struct(*values), "_batch").alias("_v")
    return rows.groupBy(*key).agg(newest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def write_changes(batch: DataFrame, root: str, batch_id: int, key: list[str]) -> None:
    """Write one update-mode micro-batch once, and every ``COMPACT_EVERY`` batches a snapshot once."""
    write_batch_once(batch, f"{root.rstrip('/')}/batch={batch_id:012d}")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        snapshot = latest_rows_per_key(batch.sparkSession, root, key, batch.schema, upto=batch_id)
        write_batch_once(snapshot, f"{root.rstrip('/')}/base={batch_id:012d}")
