import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import exact_dedup


def plain(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items()
        for _, i in g
    }


TEXTS = [*ODD_TEXTS, "a b", "ab", "a  b", "a b", "ab", "x" * 9, "x\n" * 9, "🙂🙂 🙂", *["copy of one text"] * 40]


def test_groups_match_brute_force(spark):
    rows = exact_dedup.exact_duplicates(documents(spark, TEXTS)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain(TEXTS)
    assert len(rows) == len(TEXTS)


def test_texts_that_share_a_digest_stay_apart(spark):
    weak = lambda text: F.unhex(F.format_string("%02x", F.char_length(text) % 3))
    rows = exact_dedup.exact_duplicates(documents(spark, TEXTS), digest=weak).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in rows} == {i: x[:3] for i, x in plain(TEXTS).items()}


def test_state_takes_documents_later(spark, scratch):
    rows = [(b"a", 5, 3, "f"), (b"b", 6, 3, "f")], [(b"a", 4, 3, "g"), (b"a", 9, 8, "g")], [(b"c", 1, 1, "h")]
    for part in rows:
        spark.createDataFrame(part, exact_dedup.DIGEST_SCHEMA).write.mode("append").parquet(f"{scratch}/digests")
        exact_dedup.update_groups(f"{scratch}/digests", f"{scratch}/state", f"{scratch}/groups", spark)
    got = {bytes(r.digest): tuple(r)[1:] for r in exact_dedup.read_groups(spark, f"{scratch}/groups").collect()}
    assert got == {b"a": (9, "g", 3), b"b": (6, "f", 1), b"c": (1, "h", 1)}


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(documents(spark, ["x"]).limit(0)).collect() == []


@pytest.mark.parametrize("text", [None, "", " \n"])
def test_text_without_content(spark, text):
    rows = exact_dedup.exact_duplicates(documents(spark, [text])).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 1, True, hashlib.sha256(b"").hexdigest())]
