import base64
import hashlib
import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import syncmers


def prose(seed, n=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randrange(2, 9))) for _ in range(n))


def test_anchors_do_not_depend_on_context():
    text, before, after = prose(1).encode(), prose(2, 50).encode(), prose(3, 50).encode()
    inner = set(zip(*map(list, syncmers.syncmers(text))))
    whole = set(zip(*map(list, syncmers.syncmers(before + text + after))))
    within = {(at - len(before), h) for at, h in whole if 0 <= at - len(before) <= len(text) - syncmers.LONG}
    assert within == inner


def test_no_long_gap_between_anchors():
    at, _ = syncmers.syncmers(prose(4).encode())
    assert max(b - a for a, b in zip(at, at[1:])) <= syncmers.LONG - syncmers.SHORT


def test_likeness_follows_the_shared_part():
    text, other = prose(5), prose(6)
    own = syncmers.fingerprint(text.encode())
    like = lambda x: syncmers.likeness(own, syncmers.fingerprint(x.encode()))
    assert like(text) == 1
    assert like("new words first " + text) > 0.9
    assert 0.3 < like(text[: len(text) // 2] + other[: len(text) // 2]) < 0.7
    assert like(other) < 0.05


def test_long_texts_that_share_a_passage_share_anchors():
    passage = prose(7, 200)
    one, other = (syncmers.fingerprint(f"{prose(i, 20_000)} {passage} {prose(i + 1, 20_000)}".encode()) for i in (8, 10))
    hashes = [set(np.frombuffer(x, syncmers.ANCHOR)["hash"].tolist()) for x in (one, other)]
    assert len(hashes[0] & hashes[1]) >= 5
    assert syncmers.likeness(one, other) > 0


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_neighbours_match_brute_force(spark, ranges):
    texts = [*ODD_TEXTS, *[prose(i, 20 + i) for i in range(30)]]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        rows = {r.doc_id: r for r in syncmers.compare_neighbours(documents(spark, texts).repartition(3)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        prints = [syncmers.fingerprint(t.encode()) for t in (text, edited, following)]
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert [r.fingerprint, r.edited_fingerprint] == [base64.b64encode(p).decode() for p in prints[:2]]
        assert (r.near_edited, r.near_next) == (syncmers.likeness(*prints[:2]), syncmers.likeness(prints[0], prints[2]))


def test_few_rows(spark):
    assert syncmers.compare_neighbours(documents(spark, ["x"]).limit(0)).collect() == []
    assert [r.near_next for r in syncmers.compare_neighbours(documents(spark, ["x"])).collect()] == [1]
