"""Language identification by a bidirectional gated recurrent network over bytes, trained with numpy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.samples import crc_fold, labelled_sample
from tidemark.sources.tables import read_table

WINDOW = 128  # bytes that the network reads at a time; its state starts anew in each window
LANES = 2048  # windows that are read side by side
PAD = 256  # the symbol after a text's last byte
UNKNOWN = "und"


@dataclass(frozen=True)
class Training:
    """How the network is fitted: a bounded sample per language, read as excerpts of ``excerpt`` characters."""

    per_language: int = 300
    excerpt: int = 480
    hidden: int = 8
    epochs: int = 4
    batch: int = 128
    rate: float = 0.02
    seed: int = 7


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts as rows of WINDOW symbols, and the index of each row's text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    rows = np.full((int(counts.sum()), WINDOW), PAD, np.int16)
    flat, at = rows.reshape(-1), 0
    for t, n in zip(texts, counts.tolist()):
        flat[at : at + len(t)] = np.frombuffer(t, np.uint8)
        at += n * WINDOW
    return rows, np.repeat(np.arange(len(texts)), counts)


def pieces(texts: list[bytes], size: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts a few at a time, long ones cut into pieces of ``size`` bytes; each piece comes with its text's index."""
    owners, parts, held = [], [], 0
    for i, t in enumerate(texts):
        for at in range(0, len(t), size):
            owners.append(i)
            parts.append(t[at : at + size])
            held += len(parts[-1])
            if held >= size:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities over the last but one axis."""
    x = np.exp(x - x.max(axis=-2, keepdims=True))
    return x / x.sum(axis=-2, keepdims=True)


class ByteNetwork:
    """One gated recurrent layer in each direction; every position gets language probabilities.

    ``weights`` holds, per direction, the gates' input rows (one per symbol), their
    recurrent matrix, and the output matrix, and once the output's bias. Inside,
    windows run along the last axis, so that each numpy step works on long rows.
    """

    def __init__(self, languages: list[str], hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.weights = {"bias": np.zeros((len(languages), 1), np.float32)}
        for d in "fb":
            self.weights |= {f"in_{d}": near(PAD + 1, 3 * hidden), f"re_{d}": near(3 * hidden, hidden), f"out_{d}": near(len(languages), hidden)}

    def _read(self, symbols: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States after each symbol, in reading order; symbols is (steps, windows). ``keep`` gets what training needs."""
        h_size, inputs, recurrent = self.hidden, np.ascontiguousarray(self.weights[f"in_{d}"].T), self.weights[f"re_{d}"]
        h = np.zeros((h_size, symbols.shape[1]), inputs.dtype)
        states = np.empty((len(symbols), *h.shape), inputs.dtype)
        for t, x in enumerate(symbols):
            given, back = inputs.take(x, axis=1, mode="clip"), recurrent @ h
            gates = given[: 2 * h_size]
            gates += back[: 2 * h_size]
            _sigmoid(gates)
            stay, reset = gates[:h_size], gates[h_size:]
            new = reset * back[2 * h_size :]
            new += given[2 * h_size :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, stay, reset, new, back[2 * h_size :]))
            h = np.subtract(h, new, out=states[t])
            h *= stay
            h += new
        return states

    def label(self, steps: np.ndarray, states: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Language probabilities at every position: (steps, languages, windows)."""
        states = states or {"f": self._read(steps, "f"), "b": self._read(steps[::-1], "b")}
        return _softmax(self.weights["out_f"] @ states["f"] + self.weights["out_b"] @ states["b"][::-1] + self.weights["bias"])

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Each text's language probabilities: the mean over its positions; zeros for an empty text."""
        total = np.zeros((len(texts), len(self.languages)))
        for owners, parts in pieces(texts, LANES * WINDOW):
            rows, owner = windows(parts)
            owner = np.array(owners)[owner]
            for at in range(0, len(rows), LANES):
                steps = np.ascontiguousarray(rows[at : at + LANES].T)
                sums = (self.label(steps) * (steps != PAD)[:, None]).sum(axis=0)
                np.add.at(total, owner[at : at + LANES], sums.T)
        return total / np.maximum(1, [[len(t)] for t in texts])

    def gradients(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        w, h_size, steps = self.weights, self.hidden, np.ascontiguousarray(rows.T)
        order = {"f": steps, "b": steps[::-1]}
        kept = {d: [] for d in order}
        states = {d: self._read(order[d], d, kept[d]) for d in order}
        error = self.label(steps, states)
        error[:, target, np.arange(len(rows))] -= 1
        error *= (steps != PAD)[:, None] / w["bias"].dtype.type(max(1, (steps != PAD).sum()))
        found = {"bias": error.sum(axis=(0, 2))[:, None]}
        for d, symbols in order.items():
            seen = error if d == "f" else error[::-1]
            found[f"out_{d}"] = (seen @ states[d].transpose(0, 2, 1)).sum(axis=0)
            above, carried = w[f"out_{d}"].T @ seen, 0
            into, recurrent = np.empty((len(symbols), 3 * h_size, len(rows)), w["bias"].dtype), np.zeros_like(w[f"re_{d}"])
            for t in range(len(symbols) - 1, -1, -1):
                h, stay, reset, new, back = kept[d][t]
                carried = carried + above[t]
                inner = carried * (1 - stay) * (1 - new * new)
                to_gates = [carried * (h - new) * stay * (1 - stay), inner * back * reset * (1 - reset)]
                np.concatenate([*to_gates, inner], out=into[t])
                through = np.concatenate([*to_gates, inner * reset])
                recurrent += through @ h.T
                carried = carried * stay + w[f"re_{d}"].T @ through
            by_gate = [np.bincount(symbols.reshape(-1), x.reshape(-1), PAD + 1) for x in into.transpose(1, 0, 2)]
            found |= {f"in_{d}": np.stack(by_gate, axis=1), f"re_{d}": recurrent}
        return found


def fit(texts: list[bytes], languages: list[str], how: Training = Training()) -> ByteNetwork:
    """A network fitted to labelled excerpts with the Adam rule."""
    names = sorted(set(languages))
    net, rng = ByteNetwork(names, how.hidden, how.seed), np.random.default_rng(how.seed)
    rows, owner = windows(texts)
    target = np.array([names.index(x) for x in languages])[owner]
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square, step = {k: np.zeros_like(v) for k, v in net.weights.items()}, 0
    for epoch in range(how.epochs):
        order, rate = rng.permutation(len(rows)), how.rate * (1 - epoch / how.epochs)
        for at in range(0, len(rows), how.batch):
            chosen, step = order[at : at + how.batch], step + 1
            for k, g in net.gradients(rows[chosen], target[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return net


def learn_languages(docs: DataFrame, how: Training = Training()) -> ByteNetwork | None:
    """A network for the ``lang`` values of ``docs``; None where no row has both a text and a lang.

    At most about 1.1 * how.per_language rows of each language are read to the
    driver, each as one excerpt from a place picked by a hash of doc_id.
    """
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.char_length("text") - how.excerpt))
    rows = labelled_sample(docs.where("text != ''").select("doc_id", "text", "lang"), "lang", "doc_id", how.per_language)
    found = rows.select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(how.excerpt)).cast("binary").alias("text"))
    sample = sorted((r.doc_id, r.lang, bytes(r.text)) for r in found.toLocalIterator())
    return fit([t for _, _, t in sample], [x for _, x, _ in sample], how) if sample else None


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """A struct (lang, score) for a text: the likeliest language and its probability pooled over all positions.

    Null, empty texts, texts without a letter, and all texts where there is no
    network have lang ``und`` and score 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(network.languages, object)
        for texts in batches:
            shares = network.pool([t or b"" for t in texts])
            yield pd.DataFrame({"lang": names[shares.argmax(axis=1)], "score": np.clip(shares.max(axis=1), 0, 1)})

    return F.when(text.rlike(r"\p{L}"), predict(text.cast("binary"))).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them.

    Columns doc_id, held_out (not learned from), lang_pred and score. Documents
    whose fold of three is 1 are held out.
    """
    docs = read_table(spark, folder, "documents")
    fold = crc_fold(F.col("doc_id"), 3)
    network = learn_languages(docs.where(fold != 1))
    return docs.select("doc_id", (fold == 1).alias("held_out"), language_of(F.col("text"), network).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
