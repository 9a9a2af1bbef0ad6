"""Byte-pair encoding and decoding with a public vocabulary of words.

The vocabulary file is one that the tokenizers library reads, and the library
normalises a text and splits it into words as the file says. The symbols of a
word, the last of which carries a word end, are merged in a plain list. Those of
a long one form a doubly linked list; possible merges wait in a priority queue by
rank, and entries that earlier merges made stale are skipped. Decoding
concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import os
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

from listsync.llm.memory import Memory, kept_in_worker

VOCABULARY_FILE = "word_bpe_49k.json"
CACHED = 500_000
DECODED = 1000  # texts decoded at once
SHORT = 64  # symbols of a word that are merged without a queue
NEVER = 1 << 40  # the rank of a pair that doesn't merge
# White space to Python, ordinary characters to the vocabulary file.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Letters before this one stay as they are when Unicode text is normalised, so
# that a run of them is always a single word.
BEYOND_LATIN = "\u0250"


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file, by default one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class Words(Memory):
    """Bytes of the token ids (native 32-bit integers) of each word, given by
    its symbols, one for each byte; computed when first asked for."""

    def __init__(self, ids: dict[str, int], end: str, merges: list[tuple[str, str]]):
        super().__init__(CACHED)
        self.ids, self.end = ids, end
        self.ranks = [{} for _ in range(max(ids.values()) + 1)]
        for rank, (a, b) in enumerate(merges):
            self.ranks[ids[a]][ids[b]] = rank
        self.merged = [ids[a + b] for a, b in merges]

    def make(self, word: str) -> bytes:
        symbols = [self.ids[c] for c in word[:-1]]
        symbols.append(self.ids[word[-1] + self.end])
        merge = merge_few if len(symbols) <= SHORT else merge_symbols
        return array("i", merge(symbols, self.ranks, self.merged)).tobytes()


class Encoder(Memory):
    """The same for each run of characters without white space."""

    def __init__(self, vocabulary: str):
        super().__init__(CACHED)
        file = json.loads(vocabulary)
        model = file["model"]
        self.words = Words(model["vocab"], model["end_of_word_suffix"], model["merges"])
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in file["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        library = Tokenizer.from_str(vocabulary)
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        # The character that stands for each byte: itself, or one after U+00FF.
        self.visible = dict(zip(sorted({*range(256)} - {*plain}), range(0x100, 0x200)))
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str

    def make(self, run: str) -> bytes:
        core = run[:-1] if run[-1] in ".," else run  # by far the most frequent marks
        if core.isalpha() and (core.isascii() or max(core) < BEYOND_LATIN) and (small := core.lower()).isalpha():
            word = self.words[small if small.isascii() else small.encode().decode("latin-1").translate(self.visible)]
            return word if core is run else word + self.words[run[-1]]
        parts = self.specials.split(run) if any(s in run for s in self.special) else [run]
        return b"".join(
            self.special.get(part) or b"".join([self.words[w] for w, _ in self.split(self.normalise(part))])
            for part in parts)

    def encode(self, text: str) -> bytes:
        runs = regex.split(r"[\t-\r\x85\p{Z}]+", text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, filter(None, runs)))


@kept_in_worker
def encoder(vocabulary: str) -> Encoder:
    """One for each worker process, so that its memory outlives a task."""
    return Encoder(vocabulary)


def merge_symbols(ids: list[int], ranks: list[dict[int, int]], merged: list[int]) -> list[int]:
    """Apply merges, the lowest rank first and the leftmost first among equals.
    ``ranks`` has, for each symbol, the ranks of its merges by right neighbour,
    ``merged`` what each rank makes of its pair."""
    size = len(ids)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    # The rank of each symbol and its right neighbour; -1 if they don't merge.
    waiting = [ranks[a].get(b, -1) for a, b in zip(ids, ids[1:])]
    waiting.append(-1)
    # A queue entry is rank * size + position of the left symbol.
    queue = [rank * size + i for i, rank in enumerate(waiting) if rank >= 0]
    heapify(queue)
    while queue:
        rank, i = divmod(heappop(queue), size)
        if waiting[i] != rank:
            continue  # one of the two symbols has changed since
        right = after[i]
        ids[i] = new = merged[rank]
        ids[right] = waiting[i] = waiting[right] = -1
        after[i] = follower = after[right]
        if follower < size:
            before[follower] = i
            waiting[i] = rank = ranks[new].get(ids[follower], -1)
            if rank >= 0:
                heappush(queue, rank * size + i)
        if (left := before[i]) >= 0:
            waiting[left] = rank = ranks[ids[left]].get(new, -1)
            if rank >= 0:
                heappush(queue, rank * size + left)
    return [x for x in ids if x >= 0]


def merge_few(ids: list[int], ranks: list[dict[int, int]], merged: list[int]) -> list[int]:
    """The same as :func:`merge_symbols`, faster for short words: looking through
    a short list costs less than keeping a queue."""
    waiting = [ranks[a].get(b, NEVER) for a, b in zip(ids, ids[1:])]
    while waiting and (rank := min(waiting)) != NEVER:
        i = waiting.index(rank)
        ids[i] = new = merged[rank]
        del ids[i + 1], waiting[i]
        if i:
            waiting[i - 1] = ranks[ids[i - 1]].get(new, NEVER)
        if i < len(waiting):
            waiting[i] = ranks[new].get(ids[i + 1], NEVER)
    return ids


def encode(docs: DataFrame, text_col: str = "text", into: str = "token_ids",
           vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; a null text counts as
    empty and has none. A column of that name is replaced. Strings of special
    tokens in a text become those tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        found = [own.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return docs.withColumn(into, token_ids(F.col(text_col)))


def decoded(ids: Column, spark_context, vocabulary_path: str | None = None) -> Column:
    """The text that token ids stand for. This kind of vocabulary has no rule
    for joining words, so its strings are set apart by one space, as the
    tokenizers library does; null where the ids are null."""
    file = json.loads(read_vocabulary(vocabulary_path))
    strings = {i: s for s, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
    shared = spark_context.broadcast([strings.get(i, "") for i in range(max(strings) + 1)])
    tables: list[pa.Array] = []

    @F.arrow_udf("string")
    def text(tokens: pa.Array) -> pa.Array:
        if not tables:
            tables.append(pa.array(shared.value, pa.string()))
        spelled = []
        for i in range(0, len(tokens), DECODED):
            some = tokens[i:i + DECODED]
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(some), 0).to_pylist()])
            spelled.append(pc.binary_join(pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), tables[0].take(some.flatten()), mask=some.is_null()), " "))
        return pa.concat_arrays(spelled) if spelled else pa.array([], pa.string())

    return text(ids)
