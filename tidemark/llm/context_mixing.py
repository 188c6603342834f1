"""Text likelihood: a byte model that mixes hashed-context bit predictions, and word counts as a baseline."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.samples import crc_fold
from tidemark.session import checkpointed
from tidemark.sources.tables import read_table

ORDERS = (1, 2, 3, 4)  # bytes of context of each predictor
REACH = max(ORDERS)
END = 0xFF  # follows a text's last byte; no UTF-8 text holds it
SLOTS_EACH = 4  # slots, at least, for each entry (a context with a byte's bits seen so far) that the texts hold
BLOCK = 512  # bytes after which a text's refinement is updated
BITS = np.arange(7, -1, -1)
BYTES_AT_ONCE = 1 << 22


GRAMS_AT_ONCE = 1 << 16
FIRST_WEIGHT = 0.3
HOLD = 3000.0  # how firmly a weight is held to the first one: a few thousand bits outweigh it


@dataclass(frozen=True)
class Training:
    """How many words are sent to every task."""

    frequent_words: int = 1 << 16


def grams(texts: list[bytes]) -> np.ndarray:
    """For each byte of each text and its END, that byte, lowest, and the REACH bytes before it, as one number."""
    gap = bytes(REACH)
    stream = np.frombuffer(b"".join([x for t in texts for x in (gap, t, b"\xff")]), np.uint8).astype(np.int64)
    packed = stream.copy()
    for back in range(1, REACH + 1):
        packed[back:] |= stream[:-back] << (8 * back)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes + REACH) - sizes
    return packed[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def entries(found: np.ndarray) -> np.ndarray:
    """A number of 63 bits for each gram, bit and order: a hash of the context and of the byte's bits seen so far."""
    seen = ((found[:, None] & 0xFF) | 0x100) >> (BITS + 1)
    result = np.empty((*seen.shape, len(ORDERS)), np.int64)
    for k, order in enumerate(ORDERS):
        context = (found >> 8) & ((1 << (8 * order)) - 1)
        x = (((context[:, None] << 8) | seen) * len(ORDERS) + k).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        result[..., k] = (x * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(1)
    return result


def bits(found: np.ndarray) -> np.ndarray:
    return (found[:, None] >> BITS) & 1


class BitMixer:
    """Predicts each bit from the log-odds in its contexts' slots, a table whose size is a power of two.

    The predictions are added up with weights chosen by the gate: the bits of the
    byte seen so far. ``weights`` are learned by logistic regression. While a text
    is scored, a factor on the sum is refined after each block of it, by how well
    the blocks before it were foretold.
    """

    def __init__(self, odds: np.ndarray):
        self.odds = odds  # log-odds of a one, in sixteenths
        self.shift = 64 - len(odds).bit_length()  # leaves an entry's highest bits, its slot
        self.weights = np.full((256, len(ORDERS)), FIRST_WEIGHT, np.float32)

    def inputs(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gate = ((found[:, None] & 0xFF) | 0x100) >> (BITS + 1)
        return self.odds[entries(found) >> self.shift].astype(np.float32) / 16, gate

    def equations(self, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each gate, the linear equations of the next Newton step: a matrix, and its right side as last column.

        Each gram counts as many ``times`` as it was found. Equations of different grams add up.
        """
        size = len(ORDERS)
        result = np.zeros((256, size, size + 1))
        for at in range(0, len(found), GRAMS_AT_ONCE):
            part, n = found[at : at + GRAMS_AT_ONCE], times[at : at + GRAMS_AT_ONCE, None]
            given, gate = self.inputs(part)
            odds = np.clip(np.einsum("nbk,nbk->nb", given, self.weights[gate]), -30, 30)
            chance = 1 / (1 + np.exp(-odds))
            slope = n * chance * (1 - chance)
            side = slope * odds + n * (bits(part) - chance)
            gate, given = gate.reshape(-1), np.moveaxis(given, -1, 0)
            for i in range(size):
                for j in range(i + 1):
                    result[:, i, j] += np.bincount(gate, (slope * given[i] * given[j]).reshape(-1), 256)
                result[:, i, size] += np.bincount(gate, (side * given[i]).reshape(-1), 256)
        for i in range(size):
            result[:, i, i + 1 : size] = result[:, i + 1 :, i]
        return result

    def signed(self, found: np.ndarray) -> np.ndarray:
        """The log-odds of each gram's bits as they are."""
        given, gate = self.inputs(found)
        return (np.einsum("nbk,nbk->nb", given, self.weights[gate]) * (2 * bits(found) - 1)).astype(np.float32)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text, END included."""
        codes, known = pd.factorize(grams(texts))
        signed = np.concatenate([self.signed(known[at : at + GRAMS_AT_ONCE]) for at in range(0, max(1, len(known)), GRAMS_AT_ONCE)])
        sizes = np.array([len(t) + 1 for t in texts])
        starts, factor, total = np.cumsum(sizes) - sizes, np.ones(len(texts), np.float32), np.zeros(len(texts))
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, int(sizes.max(initial=0)), BLOCK):
            live = order[: np.count_nonzero(sizes > at)]
            length = np.minimum(BLOCK, sizes[live] - at)
            first = np.cumsum(length) - length
            place = np.repeat(starts[live] + at - first, length) + np.arange(length.sum())
            odds = signed[codes[place]]
            scaled = np.clip(odds * np.repeat(factor[live], length)[:, None], -30, 30)
            wrong = np.exp(-scaled)
            total[live] -= np.add.reduceat(np.log1p(wrong).sum(axis=1), first)
            slope = np.add.reduceat((odds * wrong / (1 + wrong)).sum(axis=1), first) / length
            factor[live] = np.clip(factor[live] + 0.1 * slope, 0.5, 2)
        return total / np.log(10)


def batches_of(texts: Iterator) -> Iterator[list[bytes]]:
    """Texts as lower-case words with single spaces, in lists of about BYTES_AT_ONCE bytes; a longer text is alone in its list."""
    part, size = [], 0
    for t in texts:
        t = b" ".join((t.as_py() or b"").lower().split())
        if part and size + len(t) > BYTES_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def count_grams(docs: DataFrame) -> DataFrame:
    """Columns gram, n: how often each gram occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batches_of(batch.column(0)):
                found = np.sort(grams(texts))
                starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                yield pa.RecordBatch.from_arrays([pa.array(found[starts]), pa.array(np.diff(np.append(starts, len(found))))], ["gram", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_entries(docs: DataFrame) -> DataFrame:
    """Columns entry, zeros, ones: how often each bit followed each entry in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for at in range(0, len(found), 1 << 16):
                part, times = found[at : at + (1 << 16)], n[at : at + (1 << 16), None, None]
                codes, known = pd.factorize(entries(part).reshape(-1))
                one = np.broadcast_to(times * bits(part)[..., None], (len(part), 8, len(ORDERS))).reshape(-1)
                every = np.broadcast_to(times, (len(part), 8, len(ORDERS))).reshape(-1)
                ones, both = (np.bincount(codes, x, len(known)) for x in (one, every))
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(both - ones), pa.array(ones)], ["entry", "zeros", "ones"])

    counted = count_grams(docs).mapInArrow(count, "entry long, zeros double, ones double")
    return counted.groupBy("entry").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def solve(equations: np.ndarray) -> np.ndarray:
    """The weights that the equations ask for; gates seen for few bits stay near the first weights."""
    size = len(ORDERS)
    sides = equations[..., size] + HOLD * FIRST_WEIGHT
    return np.linalg.solve(equations[..., :size] + HOLD * np.eye(size), sides[..., None])[..., 0].astype(np.float32)


def learn_weights(mixer: BitMixer, tuning: DataFrame) -> np.ndarray:
    """The weights that foretell the whole texts of ``tuning`` best.

    Each task goes through its texts once, and takes a Newton step after each part
    of them. The equations of all tasks are added up and solved together.
    """
    size = len(ORDERS)
    names = [f"e{i}" for i in range(size * (size + 1))]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = BitMixer(mixer.odds), None
        for batch in batches:
            for texts in batches_of(batch.column(0)):
                found, times = np.unique(grams(texts), return_counts=True)
                if total is None:  # get near the solution first
                    total = 0
                    for _ in range(2):
                        own.weights = solve(own.equations(found, times))
                total = total + own.equations(found, times)
                own.weights = solve(total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), *map(pa.array, total.reshape(256, -1).T.copy())], ["gate", *names])

    parts = tuning.select(F.col("text").cast("binary")).mapInArrow(learn, ", ".join(["gate long", *(f"{c} double" for c in names)]))
    equations = np.zeros((256, len(names)))
    for gate, *row in parts.groupBy("gate").agg(*(F.sum(c) for c in names)).collect():
        equations[gate] = row
    return solve(equations.reshape(256, size, size + 1))


def learn_bits(docs: DataFrame, tuning: DataFrame) -> BitMixer:
    """A mixer with its slots counted over all of ``docs`` and ``tuning``.

    Its weights are learned from all of ``tuning`` while the slots hold the
    counts of ``docs`` alone, so that they fit texts not seen before.

    The slots are a table of one byte each. It grows with the number of different
    entries in the texts, so few of them share a slot whatever the input's size.
    """
    first = count_entries(docs).withColumns({"first_zeros": F.col("zeros"), "first_ones": F.col("ones")})
    more = count_entries(tuning).withColumns({"first_zeros": F.lit(0.0), "first_ones": F.lit(0.0)})
    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "first_zeros", "first_ones")]
    counted = checkpointed(first.unionByName(more).groupBy("entry").agg(*sums))
    size = max(16, (SLOTS_EACH * counted.count() - 1).bit_length())

    def chance(ones: str, zeros: str) -> Column:
        odds = F.log((F.sum(ones) + 0.1) / (F.sum(zeros) + 0.1)) * 16
        return F.greatest(F.lit(-127), F.least(F.lit(127), F.round(odds))).cast("tinyint")

    table = counted.groupBy(F.shiftright("entry", 63 - size).alias("slot")).agg(
        chance("first_ones", "first_zeros").alias("first"), chance("ones", "zeros").alias("all")
    ).toArrow()
    at, mixers = table["slot"].to_numpy(), []
    for name in ("first", "all"):
        odds = np.zeros(1 << size, np.int8)
        odds[at] = table[name].to_numpy()
        mixers.append(BitMixer(odds))
    mixers[1].weights = learn_weights(mixers[0], tuning)
    return mixers[1]


def words_of(text: bytes) -> list[bytes]:
    """The words of a text from ``batches_of``, then its end, written as an empty word."""
    return [*text.split(), b""]


def count_words(docs: DataFrame) -> DataFrame:
    """Columns word, c: how often each word occurs in the texts, and how many texts end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batches_of(batch.column(0)):
                found = Counter()
                for t in texts:
                    found.update(words_of(t))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "c"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_texts(docs: DataFrame, learned: DataFrame, tuning: DataFrame, how: Training = Training()) -> DataFrame:
    """Scores all ``docs`` with what ``learned`` and ``tuning`` (no rows in common) teach.

    Columns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are words and one end per text. ``base_score`` sums up the log10
    probabilities of a text's tokens by their counts in both tables, with one
    added to each count and to that of unseen words. ``score`` is the log10
    probability of the same tokens by the bit mixer, which reads the words in
    lower case with single spaces, and the end. Null counts as an empty text, whose only token is
    its end. Only ``doc_id`` and ``text`` are read.

    Counts of the most frequent words, a bounded number, go to every task. All
    other words of a text are joined with the counts.
    """
    mixer = learn_bits(learned, tuning)
    counts = checkpointed(count_words(learned.select("text").union(tuning.select("text"))))
    n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    frequent = counts.where(F.length("word") <= 64).orderBy(F.desc("c"), "word").limit(how.frequent_words)
    known = {bytes(r.word): (r.c, float(np.log10(r.c + 1))) for r in frequent.toLocalIterator()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in batches_of(batch.column(1)):
                ids, rows = batch.column(0)[at : at + len(texts)].to_pylist(), []
                at += len(texts)
                for doc_id, text, own in zip(ids, texts, mixer.score(texts).tolist()):
                    found, there, logs = Counter(words_of(text)), 0, 0.0
                    for word, n in found.items():
                        if word in known:
                            there += n
                            logs += n * known[word][1]
                        else:
                            rows.append((doc_id, word, n, n, 0, 0.0, 0.0))
                    rows.append((doc_id, b" %d" % doc_id, 0, there, there, logs, own))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    types = pa.schema([("doc_id", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("tokens", pa.int64()), ("there", pa.int64()), ("logs", pa.float64()), ("own", pa.float64())])
    parts = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, "doc_id long, word binary, n long, tokens long, there long, logs double, own double")
    joined = parts.join(counts, "word", "left")
    share = float(np.log10((n_tokens or 0) + n_words + 1))
    return joined.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("there") + F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.sum(F.col("logs") + F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 1)) - F.sum("tokens") * share).alias("base_score"),
        F.sum("own").alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document, learned from six sevenths of them.

    ``held_out`` documents (fold 2 of seven) teach nothing; all others teach the
    bit predictors and the word counts, and fold 3 the mixing weights before that.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    fold = crc_fold(F.col("doc_id"), 7)
    scored = score_texts(docs, docs.where(~fold.isin(2, 3)), docs.where(fold == 3))
    return scored.select("doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
