"""Byte-pair encoding and decoding: propose the longest tokens, verify all adjacent pairs at once, merge only where that fails."""

import functools
import heapq
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.sources.tables import read_table

WORD_END = "</w>"
NEVER = np.iinfo(np.int64).max
CHARS_AT_ONCE = 500_000
KNOWN_WORDS = 150_000  # words whose tokens a worker remembers before it starts anew

# Texts of these characters are already composed (NFC), and are split here; the tokenizer's own parts split all others.
PLAIN = regex.compile("[\t\n\r -~¡-¬®-ɏЀ-џ一-鿋‐-‧€]*")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those not encoded yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordBpe:
    """A lower-casing byte-level BPE vocabulary with marked word ends, from a tokenizer's JSON definition.

    A token made by merge number r has rank r; single bytes have rank -1.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"] or spec["post_processor"]:
            raise ValueError("not a BPE vocabulary with marked word ends and plain decoding")
        self.library = Tokenizer.from_str(definition)
        self.ids: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.marks = regex.compile("|".join(["(?!)", *(regex.escape(x) for x in self.special)]))
        self.letters = byte_letters()
        n = 1 + max([*self.ids.values(), *self.special.values()])
        self.strings = np.full(n, "", object)
        for s, i in [*self.ids.items(), *self.special.items()]:
            self.strings[i] = s
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([self.ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        self.size, self.rank, self.head, self.tail = n, np.full(n, -1), np.arange(n), np.arange(n)
        self.rank[made], self.head[made], self.tail[made] = np.arange(len(made)), left, right
        codes = left * n + right
        order = np.argsort(codes)
        self.codes, self.ranks = np.append(codes[order], NEVER), np.append(order, NEVER)
        self.merges = {(a, b): (r, c) for r, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        alone = self.compatible(left, right, np.arange(len(made)))
        sound = np.ones(n, bool)
        for r, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist())):
            sound[c] = alone[r] and sound[a] and sound[b] and self.rank[c] == r
        self.proposed = {s: i for s, i in self.ids.items() if sound[i]}
        self.longest = max(map(len, self.proposed))
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words; their tokens are ``tokens[starts[n] : starts[n + 1]]`` for word number n."""
        self.numbers, self.tokens, self.starts = WordNumbers(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging by rank leaves the border between each ``left`` and ``right`` token alone.

        Undoes the two tokens' merges from the last one back, always that of the
        higher rank (the right one's if equal, as merges of one rank run from left
        to right). If the parts that then meet at the border could have merged
        before the merge just undone, the border would not have lasted. ``before``:
        only merges across the border of a lower rank count.
        """
        left, right, good = left.copy(), right.copy(), np.ones(len(left), bool)
        limit, open_ = np.broadcast_to(np.int64(before), len(left)).copy(), np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            code = a * self.size + b
            at = np.searchsorted(self.codes, code)
            across = np.where(self.codes[at] == code, self.ranks[at], NEVER)
            good[open_] = across >= limit[open_]
            on_left = self.rank[a] > self.rank[b]
            limit[open_] = np.where(on_left, self.rank[a], self.rank[b] + 1)
            left[open_], right[open_] = np.where(on_left, self.tail[a], a), np.where(on_left, b, self.head[b])
            open_ = open_[good[open_] & (np.maximum(self.rank[a], self.rank[b]) >= 0)]
        return good

    def _propose(self, word: str) -> list[int]:
        """The longest known token at each place; empty if there is none."""
        found, at, n = [], 0, len(word)
        while at < n:
            for end in range(min(n, at + self.longest), at, -1):
                token = self.proposed.get(word[at:end] + WORD_END if end == n else word[at:end])
                if token is not None:
                    break
            else:
                return []
            found.append(token)
            at = end
        return found

    def merge(self, word: str) -> list[int]:
        """The word's tokens by merging pairs in order of rank, from left to right."""
        ids = [self.ids[x] for x in [*word[:-1], word[-1:] + WORD_END]]
        after, ahead = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(*self.merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        queue = [(r, i, a, b, c) for r, c, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] >= 0:
                ahead[after[i]] = i
            for x, y in ((ahead[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (p := (ids[x], ids[y])) in self.merges:
                    r, c = self.merges[p]
                    heapq.heappush(queue, (r, x, *p, c))
        return [x for x in ids if x >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word, given in byte letters."""
        found = [self._propose(w) for w in words]
        sizes = np.array([len(x) for x in found], np.int64)
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = sizes == 0
        failed[owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = True
        for i in np.flatnonzero(failed).tolist():
            found[i] = self.merge(words[i])
        return found

    def split(self, text: str) -> list[str]:
        """Words, and special tokens as they are. Words in byte letters, not in plain text, begin with a null character."""
        words, at = [], 0
        marks = self.marks.finditer(text) if any(x in text for x in self.special) else ()
        for mark in [*marks, None]:
            part = text[at : mark.start()] if mark else text[at:]
            if PLAIN.fullmatch(part):
                words += WORDS.findall(part.lower())
            else:
                given = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                words += ["\0" + w for w, _ in given]
            if mark:
                words.append(mark[0])
                at = mark.end()
        return words

    def _spell(self, word: str) -> str:
        return word[1:] if word[0] == "\0" else "".join([self.letters[b] for b in word.encode()])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without added special tokens; their strings in a text count as the tokens."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        number = self.numbers.__getitem__
        words = [np.fromiter(map(number, self.split(t)), np.int64) for t in texts]
        new, self.numbers.new = self.numbers.new, []
        spelt = iter(self.encode_words([self._spell(w) for w in new if w not in self.special]))
        added = [[self.special[w]] if w in self.special else next(spelt) for w in new]
        self.tokens = np.append(self.tokens, np.fromiter(chain.from_iterable(added), np.int32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(x) for x in added], dtype=np.int64))
        if not words:
            return []
        flat = np.concatenate(words)
        sizes = self.starts[flat + 1] - self.starts[flat]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.tokens[np.repeat(self.starts[flat] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum([len(w) for w in words])[:-1]])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with spaces between them, as the vocabulary has no decoder of its own."""
        return " ".join(self.strings[ids].tolist())


@functools.lru_cache(maxsize=2)
def vocabulary(definition: str) -> WordBpe:
    """One vocabulary per worker process, which remembers words from task to task."""
    return WordBpe(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer's JSON definition; by default that of ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def tokens_of(text: Column, definition: str, decode: bool = True) -> Column:
    """A struct (ids, decoded) for a text: its token ids and, unless ``decode`` is false, the text decoded from them.

    Null and empty texts, and those of white space alone, have no ids and decode to an empty text.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>" if decode else "struct<ids:array<int>>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(definition)
        for batch in batches:
            ids, part, size = [], [], 0
            for t in batch:
                part.append(t.as_py() or "")
                size += len(part[-1])
                if size > CHARS_AT_ONCE:
                    ids += bpe.encode(part)
                    part, size = [], 0
            ids += bpe.encode(part)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            decoded = [pa.array(map(bpe.decode, ids), pa.string())] if decode else []
            yield pa.StructArray.from_arrays([lists, *decoded], ["ids", "decoded"][: 1 + decode])

    return tokens(text)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in the word vocabulary: their number, and digests of the ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", tokens_of(F.col("text"), read_definition()).alias("t"))
    return docs.select(
        "doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("t.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
