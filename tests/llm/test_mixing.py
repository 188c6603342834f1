import random
from collections import Counter, defaultdict

import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Share out by weight and reshare what passes a limit, until nothing does."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), total * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def table(spark, n=1500, seed=1):
    rng = random.Random(seed)
    sources = [rng.choice(["a"] * 9 + ["b", "B", "é", "long", None]) for _ in range(n)]
    texts = [" ".join(["w"] * rng.randrange(60)) for _ in range(n)]
    return documents(spark, texts + ODD_TEXTS, sources=sources + ["odd"] * len(ODD_TEXTS)), sources + ["odd"] * len(ODD_TEXTS)


def test_taken_words_meet_each_target(spark):
    docs, sources = table(spark)
    rows = mixing.mixture(docs).collect()
    sizes, taken, got = Counter(), Counter(), {}
    for r in rows:
        s = sources[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        got[s] = (r.source_size, r.target)
        assert 0 <= r.taken <= 2 * r.size
    assert len(rows) == len(sources)
    expected = plain_targets(sizes)
    for s in sizes:
        assert got[s] == (sizes[s], pytest.approx(expected[s]))
        assert abs(taken[s] - expected[s]) <= 0.5


def test_reruns_agree_and_do_not_depend_on_partitions(spark):
    docs, _ = table(spark)
    once = sorted(mixing.mixture(docs).collect())
    assert once == sorted(mixing.mixture(docs.repartition(7)).collect())


def test_written_mix_repeats_whole_documents(spark):
    docs, _ = table(spark)
    copies = {r.doc_id: r.copies for r in mixing.mixture(docs).collect() if r.copies}
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert Counter(r.doc_id for r in mixed.collect()) == copies


def test_all_limits_below_the_budget(spark):
    docs = documents(spark, ["a b", "c"], sources=["x", "y"])
    rows = mixing.mixture(docs, mixing.Mix(total=9.0)).collect()
    assert {r.doc_id: r.taken for r in rows} == {0: 4, 1: 2}


def test_tables_without_words(spark):
    docs = documents(spark, [None, "", " "])
    assert {r.doc_id: (r["size"], r.taken) for r in mixing.mixture(docs).collect()} == {0: (0, 0), 1: (0, 0), 2: (0, 0)}
    assert mixing.mixture(docs.limit(0)).collect() == []
    assert mixing.mixed_documents(docs.limit(0)).collect() == []
