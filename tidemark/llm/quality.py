"""A quality classifier: a factorisation machine over hashed words, text structure and metadata."""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.licenses import TO_WORDS
from tidemark.llm.samples import crc_fold, labelled_sample
from tidemark.sources.tables import read_table

WORD_SLOTS = 1 << 16
MEASURES = 14
WIDTH = WORD_SLOTS + MEASURES
WORD_PART = 0.5  # how much all hashed words of a text weigh beside each measure of its structure
ASCII = np.arange(256)
KINDS = np.select([ASCII > 127, (ASCII >= 65) & (ASCII <= 90), (ASCII >= 97) & (ASCII <= 122), (ASCII >= 48) & (ASCII <= 57), (ASCII == 32) | (ASCII >= 9) & (ASCII <= 13)], [0, 1, 2, 3, 4], 5)


@dataclass(frozen=True)
class Training:
    """How the model is fitted: a bounded sample per label, passed through ``epochs`` times."""

    per_label: int = 1500
    rank: int = 8
    epochs: int = 6
    batch: int = 64
    rate: float = 0.05
    decay: float = 1e-3
    seed: int = 11


def features(text: bytes, n_chars: float) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: hashed words with the root of their share, then structure and recorded length."""
    words = text.translate(TO_WORDS).split()
    slots, counts = np.unique(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SLOTS, return_counts=True)
    letters = np.frombuffer(text, np.uint8)
    kinds, signs, gaps = np.bincount(letters, minlength=256), KINDS[letters] == 5, KINDS[letters] == 4
    shares = np.bincount(KINDS, kinds, 6) / max(1, len(text))
    lines = text.split(b"\n")
    tokens = text.split()
    measures = [
        *shares * 3, np.count_nonzero(signs[1:-1] & gaps[:-2] & gaps[2:]) / max(1, len(tokens)),
        np.count_nonzero(signs[1:] & signs[:-1]) / max(1, len(tokens)), sum(map(eq, tokens, tokens[1:])) / max(1, len(tokens)),
        np.log1p(len(text)) / 10, len(text) / max(1, len(tokens)) / 20, len(slots) / max(1, len(words)),
        len(set(lines)) / len(lines), np.log1p(max(0.0, n_chars)) / 10,
    ]
    return (
        np.concatenate([slots, np.arange(WORD_SLOTS, WIDTH)]),
        np.concatenate([WORD_PART * np.sqrt(counts / max(1, len(words))), measures]).astype(np.float32),
    )


class FactorisationMachine:
    """A logistic model with a weight per slot and, for each pair of slots, the product of two short vectors.

    With s = sum of x_i v_i over the slots, the sum over all pairs is half of
    |s|^2 - sum of |x_i v_i|^2, so a text is scored in time linear in its slots.
    """

    def __init__(self, how: Training):
        rng = np.random.default_rng(how.seed)
        self.bias, self.linear = 0.0, np.zeros(WIDTH, np.float32)
        self.vectors = rng.normal(0, 0.05, (WIDTH, how.rank)).astype(np.float32)

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        """The log-odds of label 1."""
        given = values[:, None] * self.vectors[slots]
        total = given.sum(axis=0)
        return float(self.bias + values @ self.linear[slots] + (total @ total - (given * given).sum()) / 2)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, how: Training) -> None:
        """Minimise the logistic loss by Adagrad over small batches."""
        rng = np.random.default_rng(how.seed)
        seen, seen_v, seen_b = np.full(WIDTH, 1e-6, np.float32), np.full_like(self.vectors, 1e-6), 1e-6
        for _ in range(how.epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), how.batch):
                chosen = order[at : at + how.batch]
                slots, values = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
                starts = np.cumsum([0, *(len(rows[i][0]) for i in chosen[:-1])])
                owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
                given = values[:, None] * self.vectors[slots]
                total = np.add.reduceat(given, starts)
                pairs = ((total * total).sum(axis=1) - np.add.reduceat((given * given).sum(axis=1), starts)) / 2
                odds = self.bias + np.add.reduceat(values * self.linear[slots], starts) + pairs
                error = ((1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels[chosen]) / len(chosen)).astype(np.float32)
                there, where = np.unique(slots, return_inverse=True)
                slope = np.bincount(where, error[owner] * values, len(there)) + how.decay * self.linear[there]
                slope_v = np.zeros((len(there), given.shape[1]), np.float32)
                np.add.at(slope_v, where, (error[owner] * values)[:, None] * (total[owner] - given))
                slope_v += how.decay * self.vectors[there]
                seen[there] += slope * slope
                seen_v[there] += slope_v * slope_v
                seen_b += error.sum() ** 2
                self.linear[there] -= how.rate * slope / np.sqrt(seen[there])
                self.vectors[there] -= how.rate * slope_v / np.sqrt(seen_v[there])
                self.bias -= how.rate * float(error.sum()) / seen_b**0.5


def learn_quality(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> FactorisationMachine:
    """A model of column ``quality`` (0 or 1) of ``labels`` from ``text`` and ``n_chars`` of the documents with the same doc_id.

    About 1.1 * how.per_label labels of each kind are picked first, and only
    their documents are read, as features; the bias is then set back to how often
    each label occurs. Without both labels, the model gives every text the share
    of label 1, each label counted once more.
    """

    @F.pandas_udf("slots array<int>, amounts array<float>")
    def described(texts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        found = [features(t or b"", s) for t, s in zip(texts, sizes)]
        return pd.DataFrame({"slots": [f[0].astype(np.int32) for f in found], "amounts": [f[1] for f in found]})

    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    prior = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    model = FactorisationMachine(how)
    if len(counts) == 2:
        chosen = F.broadcast(labelled_sample(known, "quality", "doc_id", how.per_label))
        sample = docs.select("doc_id", "text", "n_chars").join(chosen, "doc_id")
        size = F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0))
        found = sorted(sample.select("doc_id", "quality", described(F.col("text").cast("binary"), size).alias("f")).toLocalIterator(), key=lambda r: r.doc_id)
        labels = np.array([r.quality for r in found])
        if 0 < labels.sum() < len(labels):
            model.fit([(np.array(r.f.slots), np.array(r.f.amounts, np.float32)) for r in found], labels, how)
            model.bias += prior - np.log(labels.sum() / (len(labels) - labels.sum()))
            return model
    model.vectors[:], model.bias = 0, float(prior)
    return model


def quality_of(text: Column, n_chars: Column, model: FactorisationMachine) -> Column:
    """The probability of label 1 for a text and its recorded length; null counts as an empty text and as length 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sizes in batches:
            odds = np.array([model.score(*features(t or b"", s)) for t, s in zip(texts, sizes)], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return score(text.cast("binary"), F.coalesce(n_chars.cast("double"), F.lit(0.0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones.

    Columns doc_id, held_out (not learned from), score and predicted: 1 from a score of 0.3.
    """
    docs = read_table(spark, folder, "documents")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    model = learn_quality(docs, labels)
    rows = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), F.col("n_chars"), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
