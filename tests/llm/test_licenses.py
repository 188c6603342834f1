import random
import re

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import licenses


def plain(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [
        (label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places, key=lambda x: x[1])


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


TEXTS = [*ODD_TEXTS, "CC BY cc-by CC, BY 4.0", "cc by by cc", "GNU General Public License. All rights\nreserved", "all rights reserved all rights reserved", "éall rights reserved"]


def test_exact_phrases_match_brute_force():
    finder = licenses.NoticeFinder()
    for text in TEXTS:
        assert licenses.scan((text or "").encode(), finder)[:2] == plain(text)


def test_notices_with_errors_are_found_and_verified():
    rng, finder = random.Random(2), licenses.NoticeFinder()
    plainly = {re.sub(r"[\[\]]", "", n): x for n, x in licenses.NOTICES.items()}
    for marked, label in licenses.NOTICES.items():
        notice = re.sub(r"[\[\]]", "", marked)
        fixed = {i for x in re.findall(r"\[(.*?)\]", marked) for i in range(notice.index(x) - 1, notice.index(x) + len(x) + 1)}
        for errors in [*range(len(notice) // 10 + 1)] * 5:
            letters = list(notice)
            for at in rng.sample([i for i in range(1, len(letters) - 1) if i not in fixed], errors):
                letters[at] = rng.choice(["", "q", letters[at] + "q"])
            text = " some words before " + "".join(letters) + " and after "
            found = [x for x in finder.find(text) if x[0] == label]
            assert found, (notice, "".join(letters))
            for _, a, b, wrong, like in found:
                assert min(distance(text[a:b], n) for n, x in plainly.items() if x == label) <= wrong
                assert 0.9 <= like <= 1


def test_words_that_tell_licenses_apart_match_exactly():
    finder = licenses.NoticeFinder()
    labels = lambda text: [x[0] for x in finder.find(f" {text} ")]
    for name in ("bsd", "gpl", "isc", "mits"):
        assert labels(f"released under the {name} license") == []
    assert labels("licensed under cc by and more") == labels("licensed under the apache license version 1 1") == []
    for notice, label in licenses.NOTICES.items():
        assert labels(re.sub(r"[\[\]]", "", notice)) == [label]
    assert labels("licensed undr cc by nc and licensed under cc by sa") == ["cc-by-nc", "cc-by-sa"]


def test_a_worse_copy_beside_a_better_one_keeps_its_span():
    worse, better = "released undr the mit license", "released under the mit license"
    for text in (f" {worse} {better} ", f" {better} {worse} ", f" {worse} {better} {worse} "):
        found = licenses.NoticeFinder().find(text)
        assert [x[3] for x in found] == [int("undr" in text[x[1] : x[2]]) for x in found]
        assert len(found) == text.count("released")


def test_other_texts_have_no_notice():
    rng, finder = random.Random(3), licenses.NoticeFinder()
    words = "the under license version of free use public source all terms right permission software any".split()
    assert not finder.find(" ".join(rng.choices(words, k=3000)))


def test_spans_and_columns(spark, scratch):
    docs = documents(spark, [*TEXTS, "x y Licensed under teh Apache License, Version 2.0. z"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in licenses.document_licenses(spark, scratch).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        n, places = plain(text)
        at = [w for _, w in places]
        expected = (n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for x, _ in places})))
        assert tuple(rows[i])[1:6] == expected
        assert set(rows[i].base_labels.split(",")) <= {*rows[i].labels.split(","), ""}
    last = rows[len(TEXTS)]
    assert (last.base_labels, last.labels) == ("", "apache-2.0") and 0.9 < last.score < 1
    found = docs.where(docs.doc_id == len(TEXTS)).select(licenses.notices_in(docs.text).alias("f")).first().f
    assert [(x.first_word, x.last_word) for x in found.notices] == [(2, 9)]
