import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import language


def test_gradients_match_differences():
    net = language.ByteNetwork(["a", "b", "c"], 4, 1)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    rows = language.windows([b"hello world" * 20, b"xyz"])[0]
    target = np.arange(len(rows))

    def loss():
        shares, there = net.label(rows.T), (rows != language.PAD).T
        return -(np.log(shares[:, target, target]) * there).sum() / there.sum()

    for k, g in net.gradients(rows, target).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w, step = net.weights[k], 1e-4
        w[at] += step
        above = loss()
        w[at] -= 2 * step
        assert g[at] == pytest.approx((above - loss()) / 2 / step, rel=1e-4)
        w[at] += step


def test_windows_hold_every_byte():
    texts = [b"", b"a" * 128, b"b" * 300, b"c"]
    rows, owner = language.windows(texts)
    assert owner.tolist() == [1, 2, 2, 2, 3]
    assert [bytes(rows[owner == i][rows[owner == i] < 256].astype(np.uint8)) for i in range(4)] == texts


def plain_shares(net, text):
    """The mean over all bytes of a text, each window read byte by byte from both ends."""
    w, size, total = net.weights, net.hidden, 0
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for at in range(0, len(text), language.WINDOW):
        symbols = [*text[at : at + language.WINDOW]] + [language.PAD] * (at + language.WINDOW - len(text))
        states = {}
        for d, order in (("f", symbols), ("b", symbols[::-1])):
            h, states[d] = np.zeros(size), []
            for x in order:
                given, back = w[f"in_{d}"][x], w[f"re_{d}"] @ h
                stay, reset = sigmoid(given[:size] + back[:size]), sigmoid(given[size : 2 * size] + back[size : 2 * size])
                h = stay * h + (1 - stay) * np.tanh(given[2 * size :] + reset * back[2 * size :])
                states[d].append(h)
        for x, f, b in zip(symbols, states["f"], states["b"][::-1]):
            if x != language.PAD:
                odds = np.exp(w["out_f"] @ f + w["out_b"] @ b + w["bias"][:, 0])
                total = total + odds / odds.sum()
    return total / len(text)


def test_pooled_shares_match_reading_byte_by_byte(monkeypatch):
    monkeypatch.setattr(language, "LANES", 3)  # so that the second text is read in several pieces
    net = language.ByteNetwork(["a", "b", "c"], 4, 1)
    texts = [b"", bytes(range(256)) * 5, "zażółć gęślą jaźń".encode(), b"x"]
    found = net.pool(texts)
    assert not found[0].any()
    assert found[1:] == pytest.approx(np.array([plain_shares(net, t) for t in texts[1:]]), rel=1e-4)


def test_held_out_accuracy(spark, data_root):
    rows = language.document_languages(spark, f"{data_root}/sf0.01")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 40").select("doc_id", "lang")
    pairs = rows.where("held_out").join(known, "doc_id").collect()
    assert len(pairs) > 250
    assert sum(r.lang == r.lang_pred for r in pairs) / len(pairs) > 0.97


def test_odd_texts_and_extra_columns(spark):
    texts = [*ODD_TEXTS, "123 !?"] + ["the cat sat on the mat"] * 20 + ["der Hund und die Katze"] * 20
    docs = documents(spark, texts, ["en"] * (len(ODD_TEXTS) + 21) + ["de"] * 20).selectExpr("*", "1 lang_pred", "2 score")
    network = language.learn_languages(docs)
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.language_of(docs.text, network).alias("p")).collect()}
    blank = [i for i, t in enumerate(texts) if not any(c.isalpha() for c in t or "")]
    assert all((got[i].lang, got[i].score) == ("und", 0) for i in blank)
    assert all(got[i].lang in ("en", "de") and 0 <= got[i].score <= 1 for i in got if i not in blank)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text"], [None])
    assert language.learn_languages(docs) is None
    assert docs.select(language.language_of(docs.text, None).alias("p")).first().p.lang == "und"
    assert language.learn_languages(docs.limit(0)) is None
