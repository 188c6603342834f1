"""Periodic runs of words in texts, such as a sentence that a page repeats many times over.

A run is a stretch of words that repeats with its smallest period, at least
LEAST_PERIODS times and over at least LEAST_WORDS words, and that no
neighbouring word continues. Each of its words therefore occurs at least
LEAST_PERIODS times within it: a word that is rarer within its segment of the
text belongs to no run and splits the segment. What is left when nothing splits
any more is short in ordinary prose, and is scanned for equal words at each lag.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
BYTES_AT_ONCE = 2_000_000

Run = tuple[int, int, int]  # start, length, period


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``words`` in which every word is frequent enough for a run; ``segment`` tells texts apart."""
    at, kinds = np.arange(len(words)), int(words.max(initial=0)) + 1
    while len(at):
        _, where, counts = np.unique(segment * kinds + words[at], return_inverse=True, return_counts=True)
        frequent = counts[where] >= LEAST_PERIODS
        at, segment = at[frequent], segment[frequent]
        if not len(at):
            break
        new = np.append(True, (np.diff(at) != 1) | (np.diff(segment) != 0))
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(at)))
        if frequent.all() and (sizes >= LEAST_WORDS).all():
            return list(zip(at[starts].tolist(), (at[starts] + sizes).tolist()))
        segment, long = np.cumsum(new) - 1, np.repeat(sizes >= LEAST_WORDS, sizes)
        at, segment = at[long], segment[long]
    return []


def equal_stretch(words: np.ndarray, i: int, lag: int) -> tuple[int, int]:
    """The places (from, up to) around ``i`` where each word equals the one ``lag`` words later."""
    end, step = i, 64
    while True:
        later = words[end + lag : end + lag + step]
        other = np.flatnonzero(words[end : end + len(later)] != later)
        end += int(other[0]) if len(other) else len(later)
        if len(other) or len(later) < step:
            break
        step *= 2
    start, step = i, 64
    while start:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        start = low + int(other[-1]) + 1 if len(other) else low
        if len(other):
            break
        step *= 2
    return start, end


def lag_scan(words: np.ndarray) -> list[Run]:
    """All runs in ``words``.

    A run of period q has at least 3 q places whose word equals the one q later,
    so three of them follow each other among the multiples of q. Only those are
    compared at first: about n / q words for lag q, n log n in all. Lags go up,
    so the smallest period of a stretch comes first; ``within`` and ``until``
    hold the period and end of the run found at each place, as multiples of its
    period would only find it again.
    """
    n, found, lag = len(words), {}, 1
    within, until = np.full(n, n + 1), np.zeros(n, np.int64)
    while lag <= n // LEAST_PERIODS:
        lags = np.arange(lag, min(2 * lag, n // LEAST_PERIODS + 1))
        steps = np.arange((n - 1) // lag + 1)[:, None]
        places = steps * lags
        seen = np.where(places < n, words[np.minimum(places, n - 1)], -1 - steps)
        same = seen[1:] == seen[:-1]
        which, step = np.nonzero((same[:-2] & same[1:-1] & same[2:]).T)
        hits, periods = step * lags[which], lags[which]
        known = (periods % within[hits] == 0) & (hits + periods < until[hits])
        hits, periods = hits[~known], periods[~known]
        for first, last in zip(*(np.searchsorted(periods, np.unique(periods), side).tolist() for side in ("left", "right"))):
            q, k = int(periods[first]), first
            while k < last:
                start, end = equal_stretch(words, int(hits[k]), q)
                size = end + q - start
                if size >= max(LEAST_WORDS, LEAST_PERIODS * q) and (start, size) not in found:
                    found[start, size] = q
                    within[start : start + size], until[start : start + size] = q, start + size
                k += int(np.searchsorted(hits[k:last], max(end, int(hits[k]) + 1)))
        lag *= 2
    return sorted((start, size, q) for (start, size), q in found.items())


def runs_in_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and then period."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    ends = np.cumsum([0, *map(len, texts)])
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(ends[-1]))
    found: list[list[Run]] = [[] for _ in texts]
    for start, end in frequent_segments(words, np.repeat(np.arange(len(texts)), np.diff(ends))):
        text = int(np.searchsorted(ends, start, "right")) - 1
        found[text] += [(start - int(ends[text]) + s, size, q) for s, size, q in lag_scan(words[start:end])]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces; of each run only the first period stays."""
    if not runs:
        return b" ".join(words)
    gone = np.zeros(len(words), bool)
    for start, size, q in runs:
        gone[start + q : start + size] = True
    return b" ".join([words[i] for i in np.flatnonzero(~gone)])


RUN = "struct<start:bigint,length:bigint,period:bigint>"


def runs_of(text: Column) -> Column:
    """A struct for a text: ``runs`` (start, length, period each), ``strongest`` and ``collapsed``.

    Words lie between ASCII white space and are numbered from 0. ``strongest`` is
    the run with the most periods, partial ones included; of equals, the first,
    then the one with the smaller period; null if there is none. ``collapsed`` is
    the text in UTF-8 with single spaces and only the first period of each run.
    Null and empty texts have no runs and collapse to an empty text.
    """

    @F.arrow_udf(f"struct<runs:array<{RUN}>,strongest:{RUN},collapsed:binary>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        named = lambda r: dict(zip(("start", "length", "period"), r))
        for batch in batches:
            runs, strongest, collapsed, part, size = [], [], [], [], 0
            for i, t in enumerate(batch, 1):
                part.append((t.as_py() or b"").split())
                size += len(t.as_py() or b"")
                if size > BYTES_AT_ONCE or i == len(batch):
                    for words, found in zip(part, runs_in_texts(part)):
                        runs.append([named(r) for r in found])
                        best = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                        strongest.append(best and named(best))
                        collapsed.append(without_repeats(words, found))
                    part, size = [], 0
            columns = [pa.array(runs, pa.list_(run)), pa.array(strongest, run), pa.array(collapsed, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["runs", "strongest", "collapsed"])

    return described(text.cast("binary"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the number of its runs, the strongest one, and digests of all runs and of the collapsed text.

    ``runs_sha256`` covers a line ``start,length,period`` per run. Only ``doc_id``
    and ``text`` are read; repeated rows give repeated results.
    """
    rows = docs.select("doc_id", runs_of(F.col("text")).alias("r"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    strongest = F.col("r.strongest")
    return rows.select(
        "doc_id", F.size("r.runs").cast("long").alias("n_runs"), *(strongest[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * strongest["length"] / strongest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("r.runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("r.collapsed", 256).alias("collapsed_sha256"),
    )
