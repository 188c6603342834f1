import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import context_mixing as cm

SMALL = cm.Training(frequent_words=3)


def test_grams_hold_each_byte_with_its_context():
    text = b"abcdef"
    found = cm.grams([text, b"", b"z"])
    padded = bytes(cm.REACH) + text + b"\xff"
    expected = [int.from_bytes(padded[i : i + cm.REACH + 1], "big") for i in range(len(text) + 1)]
    assert found.tolist() == [*expected, 0xFF, ord("z"), ord("z") << 8 | 0xFF]


def test_probabilities_of_all_next_bytes_sum_to_one():
    rng = np.random.default_rng(1)
    mixer = cm.BitMixer(rng.integers(-60, 60, 1 << 22).astype(np.int8))
    given, gate = mixer.inputs(np.arange(256) | 0x61626300)
    odds = (given * mixer.weights[gate]).sum(axis=-1) * (2 * cm.bits(np.arange(256)) - 1)
    assert np.prod(1 / (1 + np.exp(-odds)), axis=1).sum() == pytest.approx(1)


def test_scores_do_not_depend_on_the_other_texts():
    mixer = cm.BitMixer(np.random.default_rng(2).integers(-60, 60, 1 << 22).astype(np.int8))
    texts = [b"a b c" * n for n in (0, 1, 300, 900)]
    assert mixer.score(texts) == pytest.approx([mixer.score([t])[0] for t in texts], rel=1e-5)


def test_slots_grow_with_the_texts(spark):
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(33, 127, 20_000))) for _ in range(20)]
    few, many = (documents(spark, texts[:n]) for n in (1, 20))
    sizes = []
    for docs in (few, many):
        known = cm.count_entries(docs).count()
        sizes.append(len(cm.learn_bits(docs, docs).odds))
        assert sizes[-1] >= 4 * known
    assert sizes[1] > max(sizes[0], 1 << 22)


def test_texts_that_teach_the_weights_teach_the_predictors_too(spark):
    docs = documents(spark, ["the cat sat on the mat"] * 5 + ["zyx wvu qpo"] * 40)
    mixer = cm.learn_bits(docs.where("doc_id < 5"), docs.where("doc_id >= 5"))
    known, unknown = mixer.score([b"zyx wvu qpo", b"kjg fdb nml"])
    assert known > unknown / 3


def test_weights_are_learned_from_every_byte_of_the_tuning_texts(spark):
    mixer = cm.BitMixer(np.random.default_rng(5).integers(-16, 17, 1 << 16).astype(np.int8))
    texts = ["some words " * n + f"and end {n}" for n in (0, 10, 3_000)] * 7 + [None, ""]
    found, times = np.unique(cm.grams([(t or "").encode() for t in texts]), return_counts=True)
    own = cm.BitMixer(mixer.odds)
    for _ in range(3):
        own.weights = cm.solve(own.equations(found, times))
    assert cm.learn_weights(mixer, documents(spark, texts).coalesce(1)) == pytest.approx(own.weights, abs=1e-5)


def test_learned_weights_are_the_best_ones():
    rng = np.random.default_rng(4)
    mixer = cm.BitMixer(rng.integers(-16, 17, 1 << 16).astype(np.int8))
    found, times = np.unique(rng.integers(97, 105, 20_000) | rng.integers(97, 105, 20_000) << 8, return_counts=True)
    for _ in range(8):
        mixer.weights = cm.solve(mixer.equations(found, times))

    def loss(weights):
        given, gate = mixer.inputs(found)
        signed = (given * weights[gate]).sum(axis=-1) * (2 * cm.bits(found) - 1)
        return (times[:, None] * np.log1p(np.exp(-signed))).sum() + cm.HOLD / 2 * ((weights - cm.FIRST_WEIGHT) ** 2).sum()

    best = loss(mixer.weights.astype(float))
    assert all(loss(mixer.weights + rng.normal(0, 0.02, mixer.weights.shape)) > best for _ in range(20))


def test_word_scores_match_brute_force(spark):
    texts = [*ODD_TEXTS, "the cat the dog The", "unseen words here"] + ["the cat sat on the mat"] * 12
    docs = documents(spark, texts)
    learned, tuning = docs.where("doc_id != 13 and doc_id < 20"), docs.where("doc_id >= 20")
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i != 13 for w in ws)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in cm.score_texts(docs, learned, tuning, SMALL).collect()}
    assert len(rows) == len(texts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert rows[20].score > rows[13].score


def test_model_compresses_held_out_text(spark, data_root):
    rows = cm.document_likelihoods(spark, f"{data_root}/sf0.01").where("held_out").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "n_chars"), "doc_id"
    ).toPandas()
    assert -rows.score.sum() * math.log2(10) / rows.n_chars.sum() < 3


def test_empty_tables(spark):
    docs = documents(spark, ["a b", ""])
    assert cm.score_texts(docs.limit(0), docs, docs, SMALL).collect() == []
    rows = cm.score_texts(docs, docs.limit(0), docs.limit(0), SMALL).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(0, 3, 0, 0), (1, 1, 0, 0)}
