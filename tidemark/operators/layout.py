"""Data layout: shards by key, evenly sized files, and one ordered file per group.

None of these adds or removes a row; they only decide which file holds it.

- ``shard_column`` / ``write_sharded``: rows with equal keys (single or
  composite; nulls form one group) share one shard folder. A hot key stays
  whole in its shard, but it is not written by one task: adaptive execution
  splits a large shard over several writers once it knows its size.
- ``write_rebalanced``: rows dealt in turn to exactly ``n`` tasks give ``n``
  files of even row counts. They travel packed, see ``gather_files``.
- ``write_growing`` / ``add_shard``: shards that stay put when another is added.
- ``write_even_bytes``: ``n`` files in order, cut where each has its share of bytes.
- ``write_consolidated``: all rows of a group in one file, sorted. One task
  writes the file, so it has to read the whole group; the rows reach it in
  order and packed as densely as possible.
"""

from __future__ import annotations

import bz2
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeutil import floor_div
from tidemark.operators.ordered import ordered_scan
from tidemark.session import checkpointed
from tidemark.streaming.runner import completed


def shard_column(keys: list[str], n: int) -> Column:
    """Shard number in [0, n) from a hash of the key columns."""
    if n < 1:
        raise ValueError("need at least one shard")
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")


def shard_by_key(df: DataFrame, keys: list[str], n: int = 8) -> DataFrame:
    """Add ``shard``; equal keys get equal shards."""
    return df.withColumn("shard", shard_column(keys, n))


def by_shard(df: DataFrame, column: str = "shard") -> DataFrame:
    """Rows of a shard together in tasks of about equal size: a large shard is split over several, by its bytes."""
    return df.hint("rebalance", column)


def write_sharded(df: DataFrame, out: str, keys: list[str], n: int = 8, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by ``shard`` folders, with as many files in each as its size asks for."""
    by_shard(shard_by_key(df, keys, n)).write.mode(mode).partitionBy("shard").parquet(out)


PARCEL_BYTES = 1 << 22  # bytes of rows, before compression, that are packed together for one file


def quick_parcel(rows: pa.Table) -> bytes:
    """``rows`` compressed by column."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def open_quick_parcel(parcel: pa.Buffer) -> Iterator[pa.RecordBatch]:
    yield from pa.ipc.open_stream(parcel)


def dense_parcel(rows: pa.Table) -> bytes:
    """``rows`` in about half of a quick parcel's bytes, for several times its work.

    Numbers and times are kept as differences, which are small in ordered rows.
    Sorting blocks (bz2) suits short messages that repeat the same words.
    """
    steps = {f.name: "DELTA_BINARY_PACKED" for f in rows.schema if pa.types.is_integer(f.type) or pa.types.is_timestamp(f.type)}
    others = [c for c in rows.column_names if c not in steps]
    sink = pa.BufferOutputStream()
    pq.write_table(rows, sink, compression="none", column_encoding=steps, use_dictionary=others, dictionary_pagesize_limit=1 << 16, write_statistics=False)
    return bz2.compress(sink.getvalue())


def open_dense_parcel(parcel: pa.Buffer) -> Iterator[pa.RecordBatch]:
    yield from pq.ParquetFile(pa.BufferReader(bz2.decompress(parcel))).iter_batches()


def pack_rows(batches: Iterator[pa.RecordBatch], n: int, column: str = "file", pack: Callable[[pa.Table], bytes] = quick_parcel) -> Iterator[pa.RecordBatch]:
    """The rows of each file as compressed parcels of about ``PARCEL_BYTES``.

    ``column`` holds the file's number; ``n`` is how many files' rows come mixed.
    """

    def parcels(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        for file in pc.unique(table[column]):
            own = table.filter(pc.equal(table[column], file)).combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array([file.as_py()], pa.int32()), pa.array([pack(own)], pa.binary())], ["file", "rows"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= n * PARCEL_BYTES:
            yield from parcels(held)
            held, size = [], 0
    if held:
        yield from parcels(held)


def unpack_rows(batches: Iterator[pa.RecordBatch], unpack: Callable[[pa.Buffer], Iterator[pa.RecordBatch]] = open_quick_parcel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parcel in batch.column("rows"):
            yield from unpack(parcel.as_buffer())


def gather_files(df: DataFrame, n: int) -> DataFrame:
    """The rows of each ``file`` in [0, n) in one partition, in no order.

    One task has to write a whole file. So that it reads little, rows are
    compressed by column before they are sent.
    """
    packed = df.mapInArrow(lambda batches: pack_rows(batches, n), "file int, rows binary")
    return packed.repartitionById(n, F.col("file")).mapInArrow(unpack_rows, df.schema)


def rebalance(df: DataFrame, n: int = 8) -> DataFrame:
    """``n`` partitions of even size, for an even rewrite of skewed input.

    Each task deals its rows in turn. It sorts them first, so that a repeated task deals them alike.
    """
    order = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    laid = df.sortWithinPartitions(*order) if order else df
    turn = F.monotonically_increasing_id() + F.spark_partition_id()
    return gather_files(laid.withColumn("file", F.pmod(turn, F.lit(n)).cast("int")), n).drop("file")


def write_rebalanced(df: DataFrame, out: str, n: int = 8, mode: str = "errorifexists") -> None:
    rebalance(df, n).write.mode(mode).parquet(out)


def pack_groups(df: DataFrame, per: list[str], order_by: list[str], n: int) -> DataFrame:
    """Dense parcels of rows: ``rows``, and ``file`` in [0, n), which is the same for all rows of a ``per`` group.

    Each task sorts its own rows first, so that a parcel holds neighbours.
    """
    file = shard_column(per, n) if per else F.lit(0)
    laid = df.withColumn("_file", file).sortWithinPartitions("_file", *per, *order_by)
    return laid.mapInArrow(lambda batches: pack_rows(batches, 1, "_file", dense_parcel), "file int, rows binary")


GROUP_TASKS = 64  # tasks, at least, over which groups are spread: with few, two large groups often share one


def consolidate(df: DataFrame, per: list[str], order_by: list[str]) -> DataFrame:
    """All rows of each ``per`` group in one partition, sorted by ``order_by``; one partition when ``per`` is empty."""
    n = max(GROUP_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if per else 1
    packed = pack_groups(df, per, order_by, n).repartitionById(n, F.col("file"))
    rows = packed.mapInArrow(lambda batches: unpack_rows(batches, open_dense_parcel), T.StructType([*df.schema.fields, T.StructField("_file", T.IntegerType())]))
    return rows.drop("_file").sortWithinPartitions(*per, *order_by)


def write_consolidated(df: DataFrame, out: str, per: list[str], order_by: list[str], mode: str = "errorifexists") -> None:
    """One folder per group holding one file, rows in ``order_by`` order inside it."""
    laid = consolidate(df, per, order_by)
    writer = laid.write.mode(mode)
    if per:
        writer = writer.partitionBy(*per)
    writer.parquet(out)


# Shards that a growing layout is prepared for.
MOST_SHARDS = 16


def rendezvous(keys: list[str], n: int) -> tuple[Column, Column]:
    """The shard in [0, n) where the key's hash with the shard's number is greatest, and the first later shard that beats it.

    The second is MOST_SHARDS if none does. Adding shard n takes over about one
    in n + 1 keys, those that name it, and leaves all others where they are.
    """
    score = lambda i: F.xxhash64(*[F.col(k) for k in keys], F.lit(i))
    best = F.array_max(F.array(*[F.struct(score(i).alias("score"), F.lit(i).alias("shard")) for i in range(n)]))
    heir = F.coalesce(*[F.when(score(i) > best["score"], F.lit(i)) for i in range(n, MOST_SHARDS)], F.lit(MOST_SHARDS))
    return best["shard"], heir


def write_growing(df: DataFrame, out: str, keys: list[str], n: int = 8) -> None:
    """Write ``df`` in folders by ``shard``, and within them by ``heir``, the later shard that will take the rows over."""
    shard, heir = rendezvous(keys, n)
    by_shard(df.withColumn("shard", shard).withColumn("heir", heir)).write.partitionBy("shard", "heir").parquet(out)


def read_growing(spark: SparkSession, out: str, schema: T.StructType, n: int) -> DataFrame:
    """The layout's rows as it was with ``n`` shards, with ``shard`` and ``heir``; only folders are left out, no rows."""
    full = T.StructType([*schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("heir", T.IntegerType())])
    return spark.read.schema(full).parquet(out).where((F.col("shard") < n) & (F.col("heir") >= n))


def add_shard(spark: SparkSession, out: str, schema: T.StructType, keys: list[str], n: int) -> None:
    """Grow the layout from ``n`` to n + 1 shards: the rows whose heir is the new shard are read and written, nothing else is touched.

    Their old folders stay for those who still read ``n`` shards. Doing it again changes nothing.
    """
    new = f"{out}/shard={n}"
    if not completed(spark, new):
        moving = read_growing(spark, out, schema, n).where(F.col("heir") == n).drop("shard", "heir")
        by_shard(moving.withColumn("heir", rendezvous(keys, n + 1)[1]), "heir").write.mode("append").partitionBy("heir").parquet(new)


def even_file_numbers(df: DataFrame, order: list[str], size: Column, n: int) -> DataFrame:
    """Add ``file``: a row with b of all T bytes before it in ``order`` goes to file n * b / T, rounded down.

    Bytes are added up over one small row per position. That gives the first
    position of each file, and the few positions (fewer than ``n``) whose equal
    rows are divided between files; with these, each row finds its file alone.
    """
    places = df.groupBy(*order).agg(F.first(size.cast("long")).alias("_size"), F.count(F.lit(1)).alias("_copies"))
    places = checkpointed(places.withColumn("_bytes", F.col("_size") * F.col("_copies")))
    total = places.agg(F.sum("_bytes")).first()[0]
    if not total:
        return df.withColumn("file", F.lit(0))
    file_at = lambda before: F.least(F.lit(n - 1), floor_div(before * n, total)).cast("int")

    groups = places.groupBy(*order[:-1]).agg(F.sum("_bytes").alias("_all"))
    bases = groups.select(*order[:-1], (F.sum("_all").over(W.orderBy(*order[:-1])) - F.col("_all")).alias("_base"))
    summed = ordered_scan(places, order[:-1], order[-1:], running_sum=("_bytes", "_upto")).join(bases, order[:-1])
    before = F.col("_base") + F.col("_upto") - F.col("_bytes")
    placed = checkpointed(summed.select(
        F.struct(*order).alias("place"), "_size", before.alias("before"), file_at(before).alias("file"),
        file_at(before + F.col("_size") * (F.col("_copies") - 1)).alias("last"),
    ))
    starts = placed.groupBy("file").agg(F.min("place").alias("place")).collect()
    divided = placed.where("file < last").collect()

    here = F.struct(*order)
    at = lambda place: F.struct(*[F.lit(place[c]).cast(df.schema[c].dataType).alias(c) for c in order])
    whole = F.greatest(F.lit(0), F.lit(0), *[F.when(here >= at(r.place), F.lit(r.file)) for r in starts])
    if not divided:
        return df.withColumn("file", whole)
    among = reduce(or_, [here == at(r.place) for r in divided])
    copy = F.row_number().over(W.partitionBy(*order).orderBy(F.lit(0))) - 1
    own = F.coalesce(*[F.when(here == at(r.place), file_at(F.lit(r.before) + copy * r._size)) for r in divided])
    return df.where(~among).withColumn("file", whole).unionByName(df.where(among).withColumn("file", own))


def write_even_bytes(df: DataFrame, out: str, order: list[str], size: Column, n: int = 8) -> None:
    """Write ``df`` as ``n`` files of even size in bytes, ``file=<number>``, that read one after another give it in ``order``."""
    numbered = even_file_numbers(df, order, size, n)
    gather_files(numbered, n).sortWithinPartitions("file", *order).write.partitionBy("file").parquet(out)
