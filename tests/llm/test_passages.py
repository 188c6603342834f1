import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import passages


def plain(texts):
    """Each text without the words of windows that start in an earlier text."""
    first, out = {}, {}
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        gone, own = set(), []
        for k in range(len(words) - passages.PASSAGE + 1):
            window = tuple(words[k : k + passages.PASSAGE])
            if first.get(window, i) < i:
                gone.update(range(k, k + passages.PASSAGE))
            own.append(window)
        for window in own:
            first.setdefault(window, i)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    """Random words, with shared passages of 40 to 120 words that are cut, joined and changed in places."""
    rng = random.Random(5)
    some = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 40)) for _ in range(n)]
    shared, texts = [some(120) for _ in range(6)], []
    for _ in range(150):
        words = some(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(120)] = "changed"
            start = rng.randint(0, 40)
            words += passage[start : start + rng.randint(40, 120)] + some(rng.choice([0, 0, 7]))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def report(docs):
    rows = docs.join(passages.repeated_passages(docs), "doc_id", "left")
    cut = rows.select("doc_id", passages.without_passages(F.col("text"), F.col("passages")).alias("k"))
    return cut.select("doc_id", "k.n_words", "k.n_removed", F.sha2("k.kept", 256)).collect()


def test_removed_words_match_brute_force(spark):
    texts = [*made_up_texts(), *ODD_TEXTS, "word " * 60, "x " + "word " * 49, "a b " * 40, "b a " * 30]
    rows = report(documents(spark, texts))
    assert len(rows) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in rows} == plain(texts)
    assert sum(r.n_removed > 0 for r in rows) > 60


def test_repeated_passages_are_as_long_as_possible(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), "other " + " ".join(words[10:200]) + " end", " ".join(words[100:149])]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, [tuple(p) for p in r.passages]) for r in rows] == [(1, [(1, 191)])]


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = documents(spark, [text, text, None])
    wide = docs.unionAll(docs).selectExpr("*", "1 as hash", "2 as seed", "3 as start", "4 as passages", "5 as first")
    rows = passages.repeated_passages(wide).collect()
    assert [(r.doc_id, [tuple(p) for p in r.passages]) for r in rows] == [(1, [(0, 80)])]
    assert passages.repeated_passages(docs.limit(0)).collect() == []
