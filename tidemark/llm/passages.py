"""Passages that documents share: seeds in common are extended to whole repeats, which stay in one document only.

A passage counts as repeated if it has PASSAGE words or more that also stand in
a document with a smaller doc_id. Each stretch of PASSAGE words (a window) has a
seed, its run of SEED words with the least hash, which depends on nothing but the
window's words. Neighbouring windows with the same seed form a stretch, so two
documents that share a passage have seeds in common, and mostly whole stretches:

1. Documents are joined on their seeds; most seeds occur in one document and go.
2. Where whole stretches are equal, all but the first document's are repeats.
3. Where a seed's stretches differ (a passage ends there, or a word was changed),
   the first document of each looks further: its windows are compared one by one.
4. Repeats that overlap or touch are joined to the longest ones.

No step pairs up the documents of a group: each compares with the smallest
doc_id, so a passage in a million documents costs a million rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.session import checkpointed, work_area
from tidemark.sources.tables import read_table

PASSAGE = 50  # words
SEED = 16  # words; a power of two


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of each two neighbouring or overlapping runs of words, from theirs."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SEED words, and of all windows."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size, seeds = 1, hashes
    while size < PASSAGE:
        step = min(size, PASSAGE - size)
        hashes = _joined(hashes[:-step], hashes[step:])
        size += step
        if size == SEED:
            seeds = hashes
    return seeds, hashes


def stretches(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same seed: a hash over them all, the seed's hash, the first window and the one after the last."""
    if len(words) < PASSAGE:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int32),) * 2
    least, windows = window_hashes(words)
    span, inner = 1, PASSAGE - SEED + 1
    while span < inner:
        step = min(span, inner - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    whole = np.add.reduceat(_joined(windows, windows), starts)
    return whole, least[starts], starts.astype(np.int32), np.append(starts[1:], len(windows)).astype(np.int32)


def _lists(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.ListArray:
    """Rows of equally long columns as a list of structs each."""
    ends = np.cumsum([0, *(len(r[0]) for r in rows)]).astype(np.int32)
    flat = [np.concatenate(c) if rows else np.empty(0, np.int64) for c in zip(*rows)]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([c.view(np.int64) if c.dtype == np.uint64 else c for c in flat], names))


def _stretches_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield _lists([stretches((t.as_py() or b"").split()) for t in batch], ["hash", "seed", "start", "stop"])


def _windows_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The windows within the given stretches (start, stop) of each text."""
    for texts, places in batches:
        rows = []
        for t, p in zip(texts, places):
            _, windows = window_hashes((t.as_py() or b"").split())
            at = np.unique(np.concatenate([np.arange(x["start"], min(x["stop"], len(windows))) for x in p.as_py()]))
            rows.append((windows[at], at.astype(np.int32)))
        yield _lists(rows, ["hash", "start"])


def _seen_before(rows: DataFrame) -> DataFrame:
    """``rows`` with ``first``, the smallest doc_id that has the same hash."""
    return rows.join(rows.groupBy("hash").agg(F.min("doc_id").alias("first")), "hash")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Columns doc_id and passages: places (start, stop) of the words that repeat a document with a smaller doc_id.

    Words lie between ASCII white space and are compared as they are; places
    count from 0. Only documents with such passages have a row. Rows that repeat
    a doc_id count as one document, so their texts should be equal. Null and
    short texts have no passages; only ``doc_id`` and ``text`` are read.
    """
    area = work_area(docs.sparkSession, "passages")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    stretches_of = F.arrow_udf(_stretches_of, "array<struct<hash:bigint,seed:bigint,start:int,stop:int>>")
    windows_of = F.arrow_udf(_windows_of, "array<struct<hash:bigint,start:int>>")
    docs.select("doc_id", F.explode(stretches_of("text")).alias("s")).select("doc_id", "s.*").write.parquet(f"{area}/stretches")
    rows = docs.sparkSession.read.parquet(f"{area}/stretches")
    shared = (
        rows.groupBy("seed").agg(*(f(c).alias(f"{n}_{c}") for c in ("doc_id", "hash") for n, f in (("low", F.min), ("high", F.max))))
        .where("low_doc_id < high_doc_id").select("seed", (F.col("low_hash") != F.col("high_hash")).alias("differ"))
    )
    met = checkpointed(_seen_before(checkpointed(rows.join(shared, "seed"))))

    open_ = met.where("doc_id = first and differ").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("places"))
    windows = docs.join(open_, "doc_id").select("doc_id", F.explode(windows_of("text", "places")).alias("w")).select("doc_id", "w.*")
    windows.write.parquet(f"{area}/windows")
    alone = _seen_before(docs.sparkSession.read.parquet(f"{area}/windows")).where("first < doc_id")

    found = met.where("first < doc_id").select("doc_id", "start", (F.col("stop") + PASSAGE - 1).alias("stop")).unionByName(
        alone.select("doc_id", "start", (F.col("start") + PASSAGE).alias("stop"))
    )
    in_order = W.partitionBy("doc_id").orderBy("start", "stop")
    apart = F.col("start") > F.coalesce(F.max("stop").over(in_order.rowsBetween(W.unboundedPreceding, -1)), F.lit(-1))
    joined = found.withColumn("new", apart.cast("int")).withColumn("number", F.sum("new").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
    longest = joined.groupBy("doc_id", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return longest.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("passages"))


def without_passages(text: Column, passages: Column) -> Column:
    """A struct (n_words, n_removed, kept) for a text: its words but those in ``passages``, joined by single spaces, in UTF-8."""

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            total, removed, kept = [], [], []
            for t, p in zip(texts, places):
                words, left, at = (t.as_py() or b"").split(), [], 0
                for x in p.as_py() or ():
                    left += words[at : x["start"]]
                    at = x["stop"]
                left += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["n_words", "n_removed", "kept"])

    return cut(text.cast("binary"), passages)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a smaller doc_id has: doc_id, n_words, n_removed and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = docs.join(repeated_passages(docs), "doc_id", "left").select("doc_id", without_passages(F.col("text"), F.col("passages")).alias("k"))
    return rows.select("doc_id", "k.n_words", "k.n_removed", F.sha2("k.kept", 256).alias("kept_sha256"))
