"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public subword
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, which a forward pass finds without listing them; that of a text is the
product over its words. Piece probabilities are learnt by expectation
maximisation from a bounded sample of labelled texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listsync.llm.memory import kept_in_worker

UNDETERMINED = "und"
WORD_START = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
# A character that no piece covers: equally unlikely in every language.
UNKNOWN = 1e-7
TINY = 1e-150
CACHED_WORDS = 300_000
GROUP_CHARS = 1_000_000


def vocabulary(path: str | None = None) -> list[str]:
    """The lower-cased pieces of a sentencepiece model, without control and
    byte pieces. ``path`` defaults to a file in ``$TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return sorted({model.id_to_piece(i).lower() for i in plain})


class Lattice:
    """The pieces found in a set of words of similar length, as arrays, so
    that one step of a pass over prefixes serves all words at once."""

    def __init__(self, words: list[str], keys: PieceKeys):
        self.sizes = np.array([len(w) for w in words])
        self.width = int(self.sizes.max())
        codes = np.zeros((len(words), self.width), np.uint64)
        for row, word in zip(codes, words):
            row[:len(word)] = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)
        # pieces[k][:, i]: the piece of k + 1 characters that starts at i, or the last piece (none).
        self.pieces, hashed = [], np.zeros_like(codes)
        for k in range(min(keys.longest, self.width)):
            hashed = hashed[:, :self.width - k] * PieceKeys.BASE + codes[:, k:]
            self.pieces.append(keys.find(hashed, single=k == 0))

    def forward(self, probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed probability of all segmentations of each prefix, and the log
        of the factor by which it was scaled up against underflow. ``probs``
        has a row for each piece and a column for each language."""
        total = np.zeros((self.width + 1, len(self.sizes), probs.shape[1]))
        scale = np.zeros_like(total)
        total[0] = 1
        for end in range(1, self.width + 1):
            for k in range(min(len(self.pieces), end)):
                total[end] += total[end - k - 1] * probs[self.pieces[k][:, end - k - 1]]
            scale[end] = scale[end - 1]
            low = total[end] < TINY
            if low.any():  # lift this prefix and all that later ones build on
                lift = np.where(low, 1 / np.maximum(total[end], 1e-300), 1)
                total[max(0, end - len(self.pieces)):end + 1] *= lift
                scale[max(0, end - len(self.pieces)):end + 1] += np.log(lift)
        return total, scale

    def log_probabilities(self, probs: np.ndarray) -> np.ndarray:
        total, scale = self.forward(probs)
        rows = np.arange(len(self.sizes))
        return np.log(np.maximum(total[self.sizes, rows], 1e-300)) - scale[self.sizes, rows]

    def expected_counts(self, probs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, weighted over all segmentations, when
        word i occurs ``times[i]`` times."""
        before = self.forward(probs[:, None])[0][:, :, 0]
        rows = np.arange(len(self.sizes))
        whole = before[self.sizes, rows]
        after = np.zeros_like(before)
        after[self.sizes, rows] = 1
        counts = np.zeros(len(probs))
        for start in range(self.width - 1, -1, -1):
            for k in range(min(len(self.pieces), self.width - start)):
                piece = self.pieces[k][:, start]
                share = after[start + k + 1] * probs[piece]
                after[start] += share
                counts += np.bincount(piece, before[start] * share * times / whole, len(probs))
        return counts


class PieceKeys:
    """Finds pieces by a hash of their characters. After the pieces come two
    more entries: a character that no piece covers, and no piece at all."""

    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        hashed = []
        with np.errstate(over="ignore"):
            for piece in pieces:
                value = np.uint64(0)
                for c in piece:
                    value = value * self.BASE + np.uint64(ord(c))
                hashed.append(value)
        self.order = np.argsort(np.array(hashed, np.uint64))
        self.sorted = np.array(hashed, np.uint64)[self.order]
        self.unknown, self.none = len(pieces), len(pieces) + 1

    def find(self, hashed: np.ndarray, single: bool) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, hashed), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashed, self.order[at], self.unknown if single else self.none)


def lattices(words: list[str], keys: PieceKeys) -> Iterator[tuple[list[int], Lattice]]:
    """Lattices over words of similar length, with the words' positions."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    while order:
        shortest = len(words[order[0]])
        most = max(1, 200_000 // (shortest + 4))
        group = [i for i in order[:most] if len(words[i]) <= shortest + shortest // 4 + 1]
        order = order[len(group):]
        yield group, Lattice([words[i] for i in group], keys)


def fit(words: Counter, pieces: list[str], rounds: int = 2, longest_word: int = 40) -> np.ndarray:
    """Piece probabilities of one language from its word counts. The first
    estimate counts every occurrence of a piece; each round replaces it by the
    expected counts over all segmentations (forward-backward). Longer words, such
    as whole sentences written without spaces, are learnt in stretches of
    ``longest_word`` characters. Lattices are built anew for each round, so that
    only one group of words is in memory."""
    stretches: Counter = Counter()
    for word, n in words.items():
        for start in range(0, len(word), longest_word):
            stretches[word[start:start + longest_word]] += n
    usable, times, keys = list(stretches), np.array(list(stretches.values()), float), PieceKeys(pieces)
    counts = np.zeros(len(pieces) + 2)
    for group, lattice in lattices(usable, keys):
        for found in lattice.pieces:
            counts += np.bincount(found.ravel(), np.repeat(times[group], found.shape[1]), len(counts))
    for _ in range(rounds):
        probs = _probabilities(counts)
        counts = sum((lattice.expected_counts(probs, times[group]) for group, lattice in lattices(usable, keys)),
                     np.zeros(len(counts)))
    return _probabilities(counts)


def _probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed; the last two entries are the unknown character and no piece."""
    known = counts[:-2] + 0.05
    return np.concatenate([known / known.sum(), [UNKNOWN, 0]])


def split_words(text: str) -> list[str]:
    return text.lower().split()


def sample_by_label(labelled: DataFrame, text_col: str, label_col: str, most: int) -> DataFrame:
    """About ``most`` different texts of each label, chosen by a hash of the
    text; all, where a label has fewer."""
    hashed = F.xxhash64(text_col)
    share = labelled.groupBy(label_col).agg((F.lit(float(most)) / F.count_distinct(hashed)).alias("_share"))
    chosen = F.pmod(hashed, F.lit(1 << 30)) < F.col("_share") * (1 << 30)
    return (labelled.select(text_col, label_col).join(F.broadcast(share), label_col).where(chosen)
            .select(text_col, label_col).distinct())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 500,
          vocabulary_path: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities of every language in ``labelled``.

    Learns from about ``texts_per_language`` different texts a language (a
    documented bound: rows without text or language are ignored), and from every
    word of these, long ones in stretches. Languages are fitted in parallel; what
    comes back to the driver is one vector of the vocabulary's size for each.
    """
    pieces = vocabulary(vocabulary_path)
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())

    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        words = Counter(WORD_START + w for t in texts["text"] for w in split_words(t))
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "probs": [fit(words, pieces)]})

    sample = sample_by_label(usable.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")),
                             "text", "lang", texts_per_language)
    rows = sample.groupBy("lang").applyInPandas(learn, "lang string, probs array<double>").collect()
    return {r["lang"]: np.array(r["probs"]) for r in sorted(rows, key=lambda r: r["lang"])}


class WordScores:
    """Log probabilities of words, kept for as long as not too many gather."""

    def __init__(self, pieces: list[str], models: list[np.ndarray]):
        self.keys = PieceKeys(pieces)
        self.probs = np.stack(models, axis=1)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, self.probs.shape[1]))

    def learn(self, words: list[str]) -> None:
        found = np.zeros((len(words), self.probs.shape[1]))
        for group, lattice in lattices([WORD_START + w for w in words], self.keys):
            found[group] = lattice.log_probabilities(self.probs)
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.table = np.concatenate([self.table, found])

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """A row for each text: its log probability in each language."""
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        split = [split_words(t) for t in texts]
        self.learn(list(set().union(*split) - self.rows.keys()))
        return np.array([self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
                         for words in split])


@dataclass(eq=False)
class Trained:
    pieces: list[str]
    models: list[np.ndarray]


@kept_in_worker
def scores_of(trained: Trained) -> WordScores:
    """One for each worker process: it outlives a task, but not the model."""
    return WordScores(trained.pieces, trained.models)


def grouped(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """The texts that have a letter, with their positions, in groups of about
    ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for i, value in enumerate(texts):
        text = value.as_py()
        if text and any(c.isalpha() for c in text):
            group.append((i, text))
            size += len(text)
            if size > GROUP_CHARS:
                yield group
                group, size = [], 0
    if group:
        yield group


def identify(docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text",
             into: str = "language", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with a column of ``lang`` and ``score``, the probability of that
    language if all are equally likely beforehand; a column of that name is
    replaced. A text that is null or has no letter is ``und`` with score 0, as
    is every text if no language was learnt."""
    languages = list(model)
    shared = docs.sparkSession.sparkContext.broadcast(Trained(vocabulary(vocabulary_path), list(model.values())))

    @F.arrow_udf("struct<lang:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, certain = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for group in grouped(texts):
            logs = scores_of(shared.value).of_texts([text for _, text in group]) if languages else []
            for (i, _), found in zip(group, logs):
                best = int(found.argmax())
                names[i], certain[i] = languages[best], 1 / np.exp(found - found[best]).sum()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(certain)], ["lang", "score"])

    return docs.withColumn(into, guess(F.col(text_col)))
