import hashlib
import random
from fractions import Fraction

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def plain_runs(words):
    """Every stretch of equal words at every lag, kept if the lag is its smallest period."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and smallest_period(words[i : j + q]) == q:
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(n=400):
    rng, texts = random.Random(3), []
    for _ in range(n):
        letters = "ab" if rng.random() < 0.3 else "abcdefgh"
        words = []
        for _ in range(rng.randint(0, 6)):
            piece = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
            words += piece * rng.randint(1, 7) + piece[: rng.randint(0, 5)]
        texts.append(words)
    return texts


def test_runs_match_brute_force():
    texts = made_up_texts()
    found = runs.runs_in_texts([[w.encode() for w in t] for t in texts])
    assert found == [plain_runs(t) for t in texts]
    assert sum(map(len, found)) > 500


def test_one_long_run_is_found_quickly():
    words = np.zeros(300_000, np.int64)
    words[100_000:200_000] = np.arange(100_000) % 1000
    assert runs.lag_scan(words) == [(0, 100_001, 1), (100_000, 100_001, 1000), (200_000, 100_000, 1)]


def test_report(spark):
    texts = [*ODD_TEXTS, "x " * 7 + "y", "a b c " * 5 + "a d", "say it\n" * 9, "a a a a a"]
    rows = {r.doc_id: r for r in runs.run_report(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        found = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        gone = {k for s, size, q in found for k in range(s + q, s + size)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        r = rows[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(found), *best)
        assert r.exponent_milli == (None if best[0] is None else 1000 * best[1] // best[2])
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in found).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["a b " * 9, None])
    wide = docs.unionAll(docs).selectExpr("*", "1 as runs", "2 as r", "3 as start", "4 as strongest")
    assert sorted(r.n_runs for r in runs.run_report(wide).collect()) == [0, 0, 1, 1]
    assert runs.run_report(docs.limit(0)).collect() == []
