import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def plain_tree(nodes):
    """The node above all ``nodes``, and for each the digests left and right of it at every level."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, a in enumerate(at):
            run = a // 3 * 3
            proofs[i].append(("".join(level[run:a]), "".join(level[a + 1 : run + 3])))
        level, at = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)], [a // 3 for a in at]
    return level[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source is not None, (r.source or "").encode())].append((r.doc_id, plain_leaf(r)))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in sorted(groups)}
    root, above = plain_tree([top for top, _ in trees.values()])
    return sorted(
        (doc, leaf, top, root, proof + over)
        for (g, (top, proofs)), over in zip(trees.items(), above)
        for (doc, leaf), proof in zip(sorted(groups[g]), proofs)
    )


def found(docs):
    rows = merkle.manifest(docs, "source", "doc_id", FIELDS).collect()
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in rows)


def small_blocks(monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    monkeypatch.setattr(merkle._unfolded, "__defaults__", (levels - 1,))


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest_matches_brute_force(spark, monkeypatch, levels):
    small_blocks(monkeypatch, levels)
    texts = [*ODD_TEXTS, *(f"text {i}" for i in range(120))]
    sources = [(None, "", "é", "web", "web", "Z", "web")[i * i % 7] for i in range(len(texts))]
    docs = documents(spark, texts, langs=[None if i % 5 == 0 else "en" for i in range(len(texts))], sources=sources)
    assert found(docs) == plain_manifest(docs.collect())


@pytest.mark.parametrize("n", [1, 2, 3, 4, 10, 28])
def test_one_group_of_any_size(spark, monkeypatch, n):
    small_blocks(monkeypatch, 2)
    docs = documents(spark, [f"text {i}" for i in range(n)])
    assert found(docs) == plain_manifest(docs.collect())


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = documents(spark, ["a\nb", "a b", None, "c\n"])
    received = merkle.leaf_digest(*map(F.col, FIELDS[:-1]), F.replace("text", F.lit("\n"), F.lit(""))).alias("received")
    rows = merkle.manifest(docs, "source", "doc_id", FIELDS, received)
    rows = rows.select("doc_id", "root", merkle.folded_root(F.col("received"), F.col("proof")).alias("folded")).collect()
    assert {r.doc_id for r in rows if r.root == r.folded} == {1, 2}


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["one", None, "three"])
    twice = docs.unionAll(docs)
    wide = twice.selectExpr("*", "1 as rank", "2 as n", "3 as grp", "4 as hash", "5 as kept", "6 as key", "7 as at")
    assert found(wide) == plain_manifest(twice.collect())
    assert found(docs.limit(0)) == []
