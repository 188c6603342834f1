"""Ordered scans cut large keys into slices and must equal a plain per-key walk."""

import random

import pytest

from tidemark.operators.ordered import _slices, ordered_scan, sequence_numbers


@pytest.fixture(autouse=True)
def _always_check_key_sizes(monkeypatch):
    from tidemark.operators import ordered

    # the inputs here are tiny; let the large-key paths be chosen by row counts alone
    monkeypatch.setattr(ordered, "SMALL_INPUT_BYTES", 0)


def _skewed(n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rng.random() < 0.6 else rng.randrange(1, 12)
        rows.append((key, rng.randrange(0, 500), rng.randrange(0, 10**6)))
    return rows


@pytest.mark.parametrize("slice_rows", [None, 100])
def test_scan_matches_brute_force(spark, slice_rows):
    rows = _skewed()
    df = spark.createDataFrame(rows, "k long, t long, v long").repartition(7)
    out = ordered_scan(
        df, ["k"], ["t", "v"], carry=["v"], seq="seq", max_before=("v", "mx"), running_sum=("v", "sm"), slice_rows=slice_rows
    ).collect()
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    got = {}
    for r in out:
        got.setdefault(r["k"], []).append((r["t"], r["v"], r["prev_v"], r["seq"], r["mx"], r["sm"]))
    assert len(out) == len(rows)
    for k, items in by_key.items():
        items.sort()
        g = sorted(got[k], key=lambda x: x[3])
        assert [x[3] for x in g] == list(range(len(items)))
        assert [(x[0], x[1]) for x in g] == items
        prev, hi, total = None, None, 0
        for (t, v), row in zip(items, g):
            total += v
            assert row[2] == prev and row[4] == hi and row[5] == total
            prev = v
            hi = v if hi is None else max(hi, v)


def test_large_key_gets_cut_points(spark):
    rows = [(0, i, i) for i in range(2000)] + [(1, i, i) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    params = {r["k"]: r for r in _slices(df, ["k"], ["t"], 100).collect()}
    assert set(params) == {0} and params[0]["_n"] == 2000 and len(set(params[0]["_cuts"])) > 10
    seq = sequence_numbers(df, ["k"], ["t"], slice_rows=100).where("k = 0").orderBy("t").collect()
    assert [r["seq"] for r in seq] == list(range(2000))


def test_repeated_evaluation_is_stable(spark):
    rows = _skewed(seed=5)
    df = spark.createDataFrame(rows, "k long, t long, v long").repartition(5)
    scanned = ordered_scan(df, ["k"], ["t", "v"], carry=["v"], seq="seq", slice_rows=50)
    first = sorted(map(tuple, scanned.collect()))
    assert sorted(map(tuple, scanned.collect())) == first
    assert scanned.count() == len(rows)


def test_ties_and_empty(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 5)], "k long, t long")
    assert sorted(r["seq"] for r in sequence_numbers(df, ["k"], ["t"], slice_rows=1).collect()) == [0, 1, 2]
    empty = spark.createDataFrame([], "k long, t long")
    assert sequence_numbers(empty, ["k"], ["t"]).count() == 0


def test_slices_grow_with_key_size(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.ordered import _slice_of

    rows = [(0, i, i) for i in range(20_000)] + [(1, i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    params = _slices(df, ["k"], ["t"], 100)
    sliced = df.join(params, ["k"], "left").withColumn("_slice", _slice_of("t", df.schema["t"].dataType, 100))
    sizes = [r["c"] for r in sliced.where("k = 0").groupBy("_slice").agg(F.count(F.lit(1)).alias("c")).collect()]
    assert len(sizes) >= 150 and max(sizes) <= 300


def test_null_keys_are_numbered_when_sliced(spark, monkeypatch):
    from tidemark.operators import ordered

    monkeypatch.setattr(ordered, "SMALL_INPUT_BYTES", 0)
    rows = spark.createDataFrame([(None, i) for i in range(30)] + [("k", i) for i in range(30)], "k string, at long")
    got = ordered.sequence_numbers(rows, ["k"], ["at"], slice_rows=4).collect()
    assert len(got) == 60 and all(r.seq == r["at"] for r in got)
