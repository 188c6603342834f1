"""Wire text, splitting, UTF-8 repair and rendering, on rows built here."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import codec


def test_one_producer_run(spark):
    ev = codec.generate_events(spark, 5000, 100)
    rows = {r["id"]: r["value"] for r in ev.collect()}
    assert rows[0] == "stream event illegitimate \t0"
    assert rows[1] == "stream event legitimate \t 1"
    assert rows[99] == "stream event legitimate \t 99"
    assert rows[100] == "stream event illegitimate \t100"
    assert rows[4999] == "stream event legitimate \t 4999"
    assert sum(len(v.encode()) for v in rows.values()) == 148_940
    illegit = [i for i, v in rows.items() if "illegitimate" in v]
    assert len(illegit) == 50 and sum(illegit) == 122_500
    assert sum(i for i in rows if i not in set(illegit)) == 12_375_000


def test_decode_round_trip_keeps_spaces(spark):
    ev = codec.generate_events(spark, 200, 100).select(F.col("id"), F.col("value").cast("binary").alias("value"))
    out = {r["id"]: (r["legitimate_event"], r["legitimate_event_id"]) for r in codec.decode_events(ev).collect()}
    assert out[0] == ("stream event illegitimate ", "0")
    assert out[1] == ("stream event legitimate ", " 1")
    assert len(out) == 200


def test_label_and_encode_negative_numbers(spark):
    df = spark.createDataFrame([(-100,), (-7,), (0,), (None,)], "event_id long")
    labelled = {r["event_id"]: r["label"] for r in codec.label_every_nth(df).collect()}
    assert labelled[-100] == "illegitimate" and labelled[-7] == "legitimate" and labelled[0] == "illegitimate"
    enc = {r["event_id"]: r["value"] for r in codec.encode_events(df).collect()}
    assert enc[-100] == "stream event illegitimate \t-100"
    assert enc[-7] == "stream event legitimate \t -7"


SPLITS = [
    ("a\tb", True, "a", "b"),
    ("a\tb\tc", True, "a", "b"),
    ("a\tb\t", True, "a", "b"),
    ("\tb", True, "", "b"),
    ("a\t\tb", True, "a", ""),
    ("a\t ", True, "a", " "),
    ("a\t\n", True, "a", "\n"),
    ("a\t", False, None, None),
    ("a\t\t", False, None, None),
    ("\t", False, None, None),
    ("a", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
]


def test_split_table(spark):
    df = spark.createDataFrame([(i, s) for i, (s, *_) in enumerate(SPLITS)], "i int, value string")
    got = {r["i"]: (r["ok"], r["legitimate_event"], r["legitimate_event_id"]) for r in codec.parse_lines(df, keep_bad=True).collect()}
    for i, (_, ok, ev, ident) in enumerate(SPLITS):
        assert got[i] == (ok, ev, ident), SPLITS[i]
    good, bad = codec.split_malformed(df)
    assert good.count() + bad.count() == len(SPLITS)
    assert {r["i"] for r in good.collect()} == {i for i, s in enumerate(SPLITS) if s[1]}
    assert codec.parse_lines(df).count() == sum(1 for s in SPLITS if s[1])


BYTES = [
    ("C3A90931", "é", "1"),
    ("61FF0931", "a�", "1"),
    ("E2820931", "�", "1"),
    ("C0800931", "��", "1"),
    ("EDA0800931", "���", "1"),
]


def test_utf8_repair_table(spark):
    df = spark.createDataFrame([(i, bytes.fromhex(h)) for i, (h, _, _) in enumerate(BYTES)], "i int, value binary")
    got = {r["i"]: (r["legitimate_event"], r["legitimate_event_id"]) for r in codec.decode_events(df).collect()}
    for i, (_, ev, ident) in enumerate(BYTES):
        assert got[i] == (ev, ident)


def test_pair_and_trace_rendering(spark):
    # made-up field values, including a comma, a line break and a null
    df = spark.createDataFrame(
        [(1, "stream event legitimate ", " 1"), (2, "a,b", "x\ny"), (3, None, "7")],
        "row_id long, legitimate_event string, legitimate_event_id string",
    )
    pairs = {r["row_id"]: r["pair"] for r in codec.format_pair(df).collect()}
    assert pairs == {1: "stream event legitimate , 1", 2: "a,b,x\ny", 3: None}
    lines = {r["row_id"]: (r["stage"], r["line"]) for r in codec.trace_lines(df, "write").collect()}
    assert lines[1] == ("write", "trace: [stream event legitimate ,  1]")
    assert lines[3] == ("write", "trace: [null, 7]")


def test_codec_plans_have_no_exchange_or_python(spark):
    ev = codec.generate_events(spark, 10).select(F.col("value").cast("binary").alias("value"))
    plan = codec.trace_lines(codec.decode_events(ev), "ingest")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_empty_input(spark):
    df = spark.createDataFrame([], "value binary")
    assert codec.decode_events(df).count() == 0
    good, bad = codec.split_malformed(spark.createDataFrame([], "value string"))
    assert good.count() == 0 and bad.count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=30))
def test_decoding_undoes_encoding(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "event_id long")
    wire = codec.encode_events(df).withColumn("value", F.col("value").cast("binary"))
    out = codec.decode_events(wire).collect()
    assert len(out) == len(ids)
    for r in out:
        n = r["event_id"]
        if n % 100 == 0:
            assert (r["legitimate_event"], r["legitimate_event_id"]) == ("stream event illegitimate ", str(n))
        else:
            assert (r["legitimate_event"], r["legitimate_event_id"]) == ("stream event legitimate ", " " + str(n))


def _reference(raw):
    """Plain-Python statement of the rule: repair, then split at tabs."""
    if raw is None:
        return (False, None, None)
    text = raw.decode("utf-8", "replace")
    ok = any(text[i] == "\t" and i + 1 < len(text) and text[i + 1] != "\t" for i in range(len(text)))
    if not ok:
        return (False, None, None)
    parts = text.split("\t")
    return (True, parts[0], parts[1])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=8).map(lambda b: bytes(x if x % 3 else 9 for x in b))), min_size=1, max_size=60))
def test_decode_matches_plain_rule_on_random_bytes(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, value binary")
    got = {r["i"]: (r["ok"], r["legitimate_event"], r["legitimate_event_id"]) for r in codec.decode_events(df, keep_bad=True).collect()}
    for i, v in enumerate(values):
        assert got[i] == _reference(v), v
