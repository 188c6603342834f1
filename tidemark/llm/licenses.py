"""License notices in texts: exact phrases, and fuzzy search for short notices from exact seeds."""

import re
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Openings and short forms of common notices, as lower-case words. The words in
# brackets tell a license from others with the same notice.
NOTICES = {
    "licensed under the [apache] license version [2 0]": "apache-2.0",
    "released under the [mit] license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the [gnu general] public license": "gpl",
    "licensed under the gnu [lesser] general public license": "lgpl",
    "licensed under the gnu [affero] general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the [mozilla] public license": "mpl",
    "licensed under the [eclipse] public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under [cc by nc]": "cc-by-nc",
    "licensed under [cc by sa]": "cc-by-sa",
    "licensed under a creative commons [attribution]": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

# Lower-cases A-Z and turns every other byte that is no digit, letter or part of a non-ASCII character into a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class NoticeFinder:
    """Finds notices with at most one wrong character in ``per_error`` characters, none of them in words in brackets.

    A notice with up to k errors, cut into k + 1 pieces, has one piece without an
    error. All pieces are looked up in one pass. Each hit says where the whole
    notice would lie, give or take k characters. Surroundings that lack a word in
    brackets, or more of the notice's three-letter runs than k errors can spoil
    (three each), hold no match; all others are matched with the notice as a
    whole, with bounded errors. They are too short for two matches, so none is
    lost beside a better one.
    """

    def __init__(self, notices: dict[str, str] = NOTICES, per_error: int = 10):
        self.notices, self.runs, self.seeds, seeds = [], [], ahocorasick.Automaton(), {}
        for number, (words, label) in enumerate(notices.items()):
            parts = re.split(r" ?\[(.*?)\] ?", words.encode().decode("latin-1"))
            fixed = [f" {x} " for x in parts[1::2]]
            spelt = "".join(f" {x} " if i % 2 else x for i, x in enumerate(parts)).strip()
            errors = len(spelt) // per_error
            loose = lambda x: f"(?:{regex.escape(x)}){{e<={errors}}}" if x else ""
            exact = lambda x: f"(?<![^ ]){regex.escape(x)}(?![^ ])"
            # A space beside a fixed word is fixed too.
            pattern = regex.compile("(?b)" + " ".join(exact(x) if i % 2 else loose(x) for i, x in enumerate(parts) if x))
            runs = [spelt[i : i + 3] for i in range(len(spelt) - 2)]
            self.notices.append((label, len(spelt), errors, pattern))
            self.runs.append((fixed, runs, len(runs) - 3 * errors))
            cuts = [len(spelt) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(spelt[a:b], []).append((number, b))
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, uses)
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int, float]]:
        """Each notice found in a text of words, with a space before and after each: label, start, end, errors and likeness (1 less the share of errors).

        Where matches overlap, only the one with the greatest likeness is kept; of equals, the longest, then the first.
        """
        places = {(number, at + 1 - end) for at, uses in self.seeds.iter(text) for number, end in uses}
        found = set()
        for number, at in places:
            label, size, errors, pattern = self.notices[number]
            fixed, runs, least = self.runs[number]
            a, b = max(0, at - errors), at + size + errors + 1
            near = text[a:b]
            if not all(x in near for x in fixed) or sum(r in near for r in runs) < least:
                continue
            m = pattern.search(text, a, b)
            if m and sum(m.fuzzy_counts) <= errors:
                wrong = sum(m.fuzzy_counts)
                found.add((label, *m.span(), wrong, 1 - wrong / size))
        kept: list[tuple[str, int, int, int, float]] = []
        for x in sorted(found, key=lambda x: (-x[4], x[1] - x[2], x[1], x[0])):
            at = bisect_left(kept, x[1], key=lambda k: k[1])
            if (at == 0 or kept[at - 1][2] <= x[1]) and (at == len(kept) or x[2] <= kept[at][1]):
                kept.insert(at, x)
        return kept


def scan(text: bytes, finder: NoticeFinder) -> tuple[int, list, list]:
    """Number of words, exact phrases (label, word) and notices (label, first word, last word, errors, likeness)."""
    words = text.translate(TO_WORDS).split()
    joined = " ".join(["", *[w.decode("latin-1") for w in words], ""]) if words else ""
    exact, placed = [], []
    for phrase, label in PHRASES.items():
        at, passed, counted = joined.find(f" {phrase} "), 0, 0
        while at >= 0:
            counted += joined.count(" ", passed, at)
            passed = at
            exact.append((label, counted))
            at = joined.find(f" {phrase} ", at + 1)
    passed = counted = 0
    for label, a, b, wrong, like in finder.find(joined):
        counted += joined.count(" ", passed, a + 1)
        passed = a + 1
        first = max(0, counted - 1)
        placed.append((label, first, first + joined.count(" ", a + 1, b), wrong, like))
    return len(words), sorted(exact, key=lambda x: x[1]), placed


FOUND = (
    "struct<n_words:bigint,phrases:array<struct<label:string,word:bigint>>,"
    "notices:array<struct<label:string,first_word:bigint,last_word:bigint,errors:int,likeness:double>>>"
)


def notices_in(text: Column) -> Column:
    """A struct (n_words, phrases, notices) of what a text says about its license.

    Words are runs of ASCII letters and digits and of non-ASCII characters, in
    lower case, counted from 0. ``phrases`` has every place of an exact phrase,
    ``notices`` every notice found with few errors and how alike it is. A null
    text counts as empty and has neither.
    """

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder()
        phrase = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        notice = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("likeness", pa.float64())]))
        for texts in batches:
            rows = [scan(t.as_py() or b"", finder) for t in texts]
            columns = [
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([[dict(zip(("label", "word"), x)) for x in r[1]] for r in rows], phrase),
                pa.array([[dict(zip(("label", "first_word", "last_word", "errors", "likeness"), x)) for x in r[2]] for r in rows], notice),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "phrases", "notices"])

    return search(text.cast("binary"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, from exact phrases and from notices with few errors.

    ``score`` is the likeness of the best match: 1 for an exact phrase, 0 if nothing is found.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", notices_in(F.col("text")).alias("f"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    words = F.col("f.phrases.word")
    return docs.select(
        "doc_id", F.col("f.n_words").alias("n_words"), F.size("f.phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        labels(F.col("f.phrases.label")).alias("base_labels"),
        labels(F.col("f.phrases.label"), F.col("f.notices.label")).alias("labels"),
        F.when(F.size("f.phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("f.notices.likeness"), F.lit(0.0))).alias("score"),
    )
