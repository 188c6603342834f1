"""Document fingerprints from closed syncmers: anchors that depend on nothing but the bytes they cover."""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

LONG, SHORT = 24, 8  # bytes of an anchor, and of the pieces inside it that are compared
SHARE = 1 << 29  # anchors whose 32-bit hash lies below this are kept: one in eight, one in about 70 bytes
LEAST = 48  # anchors in the fingerprint of a short text, if it has as many
ANCHOR = np.dtype([("hash", ">u4"), ("at", ">u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def syncmers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the text's anchors.

    A run of LONG bytes is an anchor if, of the pieces of SHORT bytes inside it,
    the one with the least hash is the first or the last. So a run is an anchor
    in every text that holds it, and no stretch of text is long without one. A
    text too short for any has the run with the least hash as its only anchor.
    """
    padded = text.ljust(LONG, b"\0")
    pieces = np.ndarray(len(padded) - SHORT + 1, "<u8", padded, strides=(1,)).astype(np.uint64)
    hashes, inner = _mix(pieces), LONG - SHORT + 1
    least, span = hashes, 1
    while span < inner:
        step = min(span, inner - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    runs = len(least)
    at = np.flatnonzero((least == hashes[:runs]) | (least == hashes[inner - 1 :]))
    every = at if len(at) else np.arange(runs)
    found = np.full(len(every), LONG, np.uint64)
    for k in range(0, LONG - SHORT + 1, SHORT):
        found = _mix(found ^ pieces[every + k])
    return (at, found) if len(at) else (every[[found.argmin()]], found[[found.argmin()]])


def fingerprint(text: bytes) -> bytes:
    """The anchors with a hash below SHARE, or else the LEAST lowest, each as its hash and first place.

    So fingerprints grow with their texts, and a passage brings the same anchors
    into the fingerprint of every long text that holds it. An empty text has none.
    """
    if not text:
        return b""
    at, hashes = syncmers(text)
    high, first = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_index=True)
    kept = np.empty(min(max(LEAST, int(np.searchsorted(high, SHARE))), len(high)), ANCHOR)
    kept["hash"], kept["at"] = high[: len(kept)], np.minimum(at[first[: len(kept)]], 0xFFFFFFFF)
    return kept.tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The share of anchors that two fingerprints have in common in the same order, from 0 to 1.

    Only hashes up to where both fingerprints are complete count. Two empty texts are alike.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(x, ANCHOR) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    complete = min([max(SHARE - 1, int(x["hash"][-1])) for x in (a, b) if len(x) >= LEAST], default=0xFFFFFFFF)
    a, b = a[a["hash"] <= complete], b[b["hash"] <= complete]
    _, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    chain: list[int] = []  # the least end of an ordered run of each length
    for place in b["at"][j][np.argsort(a["at"][i], kind="stable")].tolist():
        k = bisect_left(chain, place)
        chain[k : k + 1] = [place]
    return 2 * len(chain) / (len(a) + len(b))


RESULT = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def compare(doc_id: int, text: str, own: bytes, following: str, next_print: bytes) -> tuple:
    """One result row: the text against its edited form, whose last half comes from the next text."""
    half = len(text) // 2
    edited = (text[: len(text) - half] + following[:half]).encode()
    changed = fingerprint(edited)
    return doc_id, len(text), hashlib.sha256(edited).digest(), own, changed, likeness(own, changed), likeness(own, next_print)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they and the next text are.

    The next document is the one with the next smaller doc_id; the one with the
    largest follows the last. In the edited form, the last half of the characters
    is replaced by as many from the start of the next text, or all of it. Null
    counts as empty. Only ``doc_id`` (unique) and ``text`` are read; an empty
    table gives an empty result.

    Texts are dealt once into ranges of doc_id, and each task walks its range in
    order. The first text of each range is also dealt to the range before it, as
    its end, so nothing but the texts is written between steps.
    """
    types = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}[t]) for n, t in (x.split() for x in RESULT.split(", "))])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, ends in zip(*batch.columns[:3]):
                row = (doc_id.as_py(), text.as_py(), fingerprint(text.as_py().encode()))
                if last:
                    rows.append(compare(*last, *row[1:]))
                last = None if ends.as_py() else row
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [1.0])).first()
    # The largest doc_id of each range, in falling order.
    firsts = sorted({cuts[0], *(cuts[1] or [])}, reverse=True)[:ranges] if cuts[0] is not None else [0]
    own = F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first >= F.col("doc_id"))) - 1
    before = F.when(F.col("doc_id").isin(firsts), F.pmod(own - 1, F.lit(len(firsts))))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), own.alias("own"), before.alias("before"))
    places = F.array_compact(F.array(
        F.struct(F.col("own").alias("range"), F.lit(False).alias("ends")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("ends"))),
    ))
    dealt = texts.select("doc_id", "text", F.inline(places)).select("doc_id", "text", "ends", "range")
    rows = dealt.repartitionById(len(firsts), F.col("range")).sortWithinPartitions("ends", F.desc("doc_id")).mapInArrow(walk, RESULT)
    in_one_line = lambda c: F.translate(F.base64(c), "\r\n", "")
    return rows.withColumns({
        "edited_sha256": F.lower(F.hex("edited_sha256")), "fingerprint": in_one_line("fingerprint"),
        "edited_fingerprint": in_one_line("edited_fingerprint"),
    })


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return compare_neighbours(read_table(spark, folder, "documents"))
