import random

import pytest
import xxhash

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import simhash
from tidemark.llm.graph import connected_components


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius):
    found = {}
    for start in sorted(ids):
        if start in found:
            continue
        front = [start]
        found[start] = start
        while front:
            x = front.pop()
            for y in ids:
                if y not in found and (prints[x] ^ prints[y]).bit_count() <= radius:
                    found[y] = start
                    front.append(y)
    return found


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_some_mask_hides_any_differing_bits(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(radius)
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not differing & m for m in masks)
    assert all(m.bit_count() >= 25 for m in masks)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = rng.choices(vocabulary, k=120)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    assert {i: r.component_id for i, r in got.items()} == plain_components(list(prints), prints, 3)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_large_buckets_keep_every_connection(spark, radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(63)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(20), rng.randrange(6))) for _ in range(150)})
    frame = spark.createDataFrame([(x,) for x in prints], "fp long")
    expected = plain_components(prints, {x: x for x in prints}, radius)
    for limit in (2, 4096):
        links = simhash.fingerprint_links(frame, radius, pairwise_up_to=limit)
        groups = {r.node: r.component for r in connected_components(links).collect()}
        labels = {x: groups.get(x, x) for x in prints}
        assert len(set(labels.values())) == len(set(expected.values()))
        assert len({(labels[x], expected[x]) for x in prints}) == len(set(expected.values()))


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id a", "id + 1 b")
    assert len({r.component for r in connected_components(links).collect()}) == 1


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).collect() == []
