import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import bpe


@pytest.fixture(scope="module")
def both():
    definition = bpe.read_definition()
    return bpe.WordBpe(definition), Tokenizer.from_str(definition)


def assert_equal(both, texts):
    ours, library = both
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, e in zip(texts, ours.encode(texts), expected):
        assert ids.tolist() == e.ids, text[:100]
        assert ours.decode(ids) == library.decode(e.ids, skip_special_tokens=False)


def test_odd_texts(both):
    marked = ["<|endoftext|>x <|startoftext|>", "a</w>", "I'LL don't 's", "ΑΣ Σ é İ ß", "\x1c\x85\xa0​½²٣", "\0\0a"]
    assert_equal(both, [t or "" for t in ODD_TEXTS] + marked)


def test_plain_characters_are_split_like_the_library(both):
    plain = [chr(c) for c in range(0x10000) if bpe.PLAIN.fullmatch(chr(c))]
    assert len(plain) > 20_000
    assert all(unicodedata.is_normalized("NFC", c) for c in plain)
    assert_equal(both, ["a".join(plain[i : i + 50]) + " " + " ".join(plain[i : i + 50]) for i in range(0, len(plain), 50)])


def test_random_words(both):
    rng = random.Random(3)
    letters = ["etaoin", "abcdefghijklmnopqrstuvwxyz", "aé日🙂'", "ab"]
    assert_equal(both, [" ".join("".join(rng.choices(rng.choice(letters), k=rng.randrange(1, 30))) for _ in range(300)) for _ in range(60)])


def test_whole_documents(both, spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    assert_equal(both, texts)


def test_remembered_words_can_be_dropped(both, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 2)
    for _ in range(3):
        assert_equal(both, ["one two three", "three four"])


def test_column_of_tokens(spark, both):
    docs = documents(spark, ODD_TEXTS)
    rows = docs.select("doc_id", bpe.tokens_of(docs.text, bpe.read_definition()).alias("t")).collect()
    for r in rows:
        e = both[1].encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False)
        assert (r.t.ids, r.t.decoded) == (e.ids, both[1].decode(e.ids, skip_special_tokens=False))
    assert len(rows) == len(ODD_TEXTS)
    assert docs.limit(0).select(bpe.tokens_of(docs.text, bpe.read_definition())).collect() == []
