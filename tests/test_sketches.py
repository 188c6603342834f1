"""Sketch-based jobs against exact answers: heavy hitters, distinct estimates and quantile ranks."""

import random
from collections import Counter

import duckdb
import pytest

from tidemark.operators.sketches import heavy_hitters
from tidemark.plans import topics


def test_heavy_hitters_guarantee_on_skewed_rows(spark):
    rng = random.Random(5)
    keys = [b"hot"] * 3000 + [b"warm%d" % i for i in range(3) for _ in range(150)] + [None] * 2000
    keys += [b"cold%d" % rng.randrange(5000) for _ in range(5000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key binary").repartition(6)
    got = {bytes(r["key"]): r["approx_n"] for r in heavy_hitters(df, "key", 0.01, 0.005).collect()}
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.005 * n


def _exact(sql, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{folder}/topic_records.parquet')")
    con.execute(f"CREATE VIEW feed_lines AS SELECT * FROM read_parquet('{folder}/feed_lines.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitter_keys_job(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {bytes(r["key"]): r["approx_rows"] for r in topics.heavy_hitter_keys(spark, folder).collect()}
    n = _exact("SELECT count(*) FROM topic_records", folder)[0][0]
    exact = dict(_exact("SELECT key, count(*) FROM topic_records WHERE key IS NOT NULL GROUP BY key", folder))
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert bytes(k) in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and abs(est - exact[k]) <= 0.005 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_event_ids(spark, data_root, scale):
    from tidemark.plans import duck as D

    folder = f"{data_root}/{scale}"
    sql = f"SELECT topic, count(DISTINCT id_text) FROM {D.decoded_records_sql('topic, partition, \"offset\", value')} WHERE ok GROUP BY topic"
    exact = dict(_exact(sql, folder))
    got = {r["topic"]: r["approx_ids"] for r in topics.approx_distinct_event_ids_per_topic(spark, folder).collect()}
    assert set(got) == set(exact)
    for t, c in exact.items():
        assert abs(got[t] - c) <= 0.05 * c


def test_message_size_quantile_ranks(spark, sf001):
    rows = _exact('SELECT topic, octet_length(value) FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records) WHERE value IS NOT NULL', sf001)
    by_topic = {}
    for t, n in rows:
        by_topic.setdefault(t, []).append(n)
    got = {r["topic"]: r for r in topics.approx_message_size_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_topic)
    for t, sizes in by_topic.items():
        sizes.sort()
        n = len(sizes)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[t][col]
            assert v in sizes
            lo = sum(1 for s in sizes if s < v)
            hi = sum(1 for s in sizes if s <= v)
            # some rank held by value v lies within 1% of n of q * n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_cardinality_per_hour(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sql = "SELECT topic, date_trunc('hour', timestamp AT TIME ZONE 'UTC'), count(DISTINCT key) FROM topic_records WHERE key IS NOT NULL GROUP BY 1, 2"
    exact = {(t, h): c for t, h, c in _exact(sql, folder)}
    got = {(r["topic"], r["hour"].replace(tzinfo=None)): r["approx_keys"] for r in topics.topic_key_cardinality_per_hour(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert abs(got[k] - c) <= 0.05 * c
