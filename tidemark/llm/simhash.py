"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.session import checkpointed
from tidemark.sources.tables import read_table

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: bit i is set when it is set in over half the shingle hashes.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][size - 1 :]
    set_in, n = np.zeros(BITS, np.int64), len(ends)
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides every differing bit of any two fingerprints within ``radius``.

    Bit i gets a non-zero vector m(i) of radius + 1 bits; the mask of a non-zero
    vector v keeps the bits where m(i) and v have an odd number of ones in
    common. At most ``radius`` differing bits give at most ``radius`` linear
    conditions on v, so some v is orthogonal to all of them and its mask hides
    them. Each mask keeps about half the bits.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must lie between 0 and 7")
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << i for i in range(BITS) if ((1 + i % len(vectors)) & v).bit_count() % 2) for v in vectors]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def spanning_links(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect what all such links connect, at most one per fingerprint."""
    left, links = fingerprints, []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                front += list(found)
                left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, radius: int, pairwise_up_to: int = 4096) -> DataFrame:
    """Columns a, b: links between distinct fingerprints (column ``fp``) at ``radius`` differing bits or fewer.

    Together they connect the same fingerprints as all such links. Every pair
    within the radius meets in a bucket (mask, masked bits). A bucket of up to
    ``pairwise_up_to`` fingerprints is compared within one array. In a larger
    one, fingerprints are dealt into small cliques instead (see ``_cliques``),
    so no pairs of a large bucket are ever formed.
    """
    masks = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)])
    dealt = prints.select("fp", F.posexplode(masks).alias("mask", "bits"))
    buckets = dealt.groupBy("mask", "bits").agg(
        F.count("*").alias("n"), F.bit_or("fp").bitwiseXOR(F.bit_and("fp")).alias("varying")
    )
    members = checkpointed(dealt.join(buckets.where("n > 1"), ["mask", "bits"]))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for batch in groups:
            found = (spanning_links(np.array(g, np.int64), radius) for g in batch.to_pylist())
            yield pa.array([[{"a": a, "b": b} for a, b in links] for links in found], kind)

    small = (
        members.where(F.col("n") <= pairwise_up_to).groupBy("mask", "bits").agg(F.collect_list("fp").alias("fps"))
        .select(F.inline(compare("fps")))
    )
    return small.union(_cliques(members.where(F.col("n") > pairwise_up_to), radius)).distinct()


def _cliques(members: DataFrame, radius: int) -> DataFrame:
    """Links within large buckets, from keys that only fingerprints within the radius can share.

    With r = 2f or r = 2f + 1, each fingerprint is given every key made by
    flipping up to f of the bucket's varying bits and, for odd r, leaving one
    more bit out. Two fingerprints share a key exactly when they differ in at
    most r bits, so each key's fingerprints form a clique, and linking them to
    the least one keeps every connection. Work grows with the fingerprints,
    not with their pairs.
    """
    positions = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.col("varying").bitwiseAND(_power(i)) != 0)
    keyed = members.select("fp", "varying", positions.alias("free"))
    if radius % 2:
        keyed = keyed.withColumn("out", F.explode("free")).withColumn("key", F.col("fp").bitwiseAND(F.bitwise_not(_power(F.col("out")))))
    else:
        keyed = keyed.withColumn("out", F.lit(-1)).withColumn("key", F.col("fp"))
    for _ in range(radius // 2):
        flips = F.array_append(F.transform("free", _power), F.lit(0).cast("long"))
        keyed = keyed.withColumn("flip", F.explode(flips)).withColumn("key", F.col("key").bitwiseXOR(F.col("flip")))
    if radius % 2:
        keyed = keyed.withColumn("key", F.col("key").bitwiseAND(F.bitwise_not(_power(F.col("out")))))
    cliques = keyed.groupBy("out", "key").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return cliques.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b")


def _power(i):
    return F.call_function("shiftleft", F.lit(1).cast("long"), i.cast("int"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Two documents are linked when their fingerprints differ in ``radius`` bits or
    fewer; component_id is the smallest doc_id reachable over links, the
    document's own included. Only ``doc_id`` and ``text`` are read. A null or
    empty text, or one without words, has fingerprint zero and is linked like
    any other. Rows that repeat a doc_id each get a row. An empty table gives an
    empty result.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_signed(fingerprint(t.as_py() or b"", shingle_words)) for t in texts], pa.int64())

    rows = checkpointed(docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fp")))
    prints = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(prints.select("fp"), radius))
    joined = prints.join(groups, prints.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = checkpointed(joined.join(firsts, "component").select("fp", "component_id"))
    return rows.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=3)
