"""URL filter: explicit rules first, then what the words of a URL suggest.

Names in hosts and paths are often words run together. A unigram model splits
them with the Viterbi algorithm into the likeliest words; multinomial naive
Bayes, learnt from labelled names, then scores the words of host and path.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listsync.llm.memory import kept_in_worker
from listsync.llm.site_names import ORDINARY, UNWANTED

VOCABULARY_FILE = "word_bpe_49k.json"
MARKS = re.compile(r"[^a-z]+")
# The share of sites taken to be unwanted before a word is read, and how often each
# word counts as seen in addition.
PRIOR, SMOOTHING = 0.17, 0.2


class Words:
    """Splits names into words. Word probabilities fall with the rank in a
    public vocabulary (Zipf's law), which ``more`` words follow; unknown letters
    cost more, each alone."""

    def __init__(self, vocabulary: str, more: Iterable[str] = ()):
        model = json.loads(vocabulary)["model"]
        end = model["end_of_word_suffix"]
        found = [w.removesuffix(end) for w, _ in sorted(model["vocab"].items(), key=lambda x: x[1]) if w.endswith(end)]
        words = [w for w in dict.fromkeys([*found, *more]) if w.isascii() and w.isalpha() and len(w) > 2]
        total = sum(1 / (rank + 10) for rank in range(len(words)))
        self.cost = {w: log((rank + 10) * total) for rank, w in enumerate(words)}
        self.longest = max(map(len, words), default=1)
        self.unknown = 2 * log(10 * total * max(1, len(words)))

    def split(self, name: str) -> list[str]:
        """The likeliest words of a name of small letters."""
        best, last = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1] + self.unknown, end - 1)]
            for start in range(max(0, end - self.longest), end):
                if (cost := self.cost.get(name[start:end])) is not None:
                    options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            last.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[last[end]:end])
            end = last[end]
        return words[::-1]


class Filter:
    """Scores the words of URLs; see :func:`judge`."""

    def __init__(self, vocabulary: str, unwanted: tuple[str, ...], ordinary: tuple[str, ...]):
        self.words = Words(vocabulary, (w for name in (*unwanted, *ordinary) for w in MARKS.split(name.lower())))
        counts = [Counter(w for name in names for w in self.tokens(name)) for names in (unwanted, ordinary)]
        known = set().union(*counts)
        totals = [sum(c.values()) + SMOOTHING * len(known) for c in counts]
        self.weight = {w: log((counts[0][w] + SMOOTHING) / totals[0]) - log((counts[1][w] + SMOOTHING) / totals[1])
                       for w in known}
        self.tokens_of = lru_cache(maxsize=100_000)(self.tokens)

    def tokens(self, text: str) -> list[str]:
        return [w for name in MARKS.split(text.lower()) if name for w in self.words.split(name) if len(w) > 1 or name == w]

    def unwanted(self, host: str, path: str, prior: float) -> float:
        """Probability that a URL is unwanted; words never seen say nothing."""
        logit = log(prior / (1 - prior)) + sum(self.weight.get(w, 0.0) for w in (*self.tokens_of(host), *self.tokens(path)))
        return 1 / (1 + exp(-max(-500.0, min(500.0, logit))))


@kept_in_worker
def filter_of(vocabulary: str, unwanted: tuple[str, ...], ordinary: tuple[str, ...]) -> Filter:
    return Filter(vocabulary, unwanted, ordinary)


def longest_rule(host: str, path: str, rules: dict[str, list[str]]) -> str | None:
    """The longest fitting rule; ``rules`` has the rules of each host."""
    found = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule[len(host):]) and (found is None or len(rule) > len(found)):
                found = rule
        host = host.partition(".")[2]
    return found


def judge(rows: DataFrame, rules: dict[str, str], url_col: str = "url", unwanted: tuple[str, ...] = UNWANTED,
          ordinary: tuple[str, ...] = ORDINARY, prior: float = PRIOR, vocabulary_path: str | None = None) -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block)
    and ``unwanted``, the probability by the words; columns of these names are
    replaced.

    ``rules`` maps a host and the start of a path (``example.org/ads/``) to a
    verdict. A rule fits its host and all subdomains, the longest one wins, and
    no rule leaves the verdict to the words. The host ends at the first ``/``,
    ``?`` or ``#`` and has A-Z in small letters. A null URL, or one without
    ``://``, has an empty host and path and is allowed.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        by_host.setdefault(rule.partition("/")[0], []).append(rule)

    @F.arrow_udf("struct<rule:string,verdict:string,unwanted:double>")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        scorer = filter_of(shared.value, unwanted, ordinary)
        found = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            rule, score = longest_rule(host, path, by_host), scorer.unwanted(host, path, prior)
            found.append((rule, rules[rule] if rule else "block" if score > 0.5 else "allow", score))
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.string()),
                                           pa.array([f[2] for f in found], pa.float64())], ["rule", "verdict", "unwanted"])

    def part(group: int):
        return F.coalesce(F.regexp_extract(url_col, r"://([^/?#]*)([^?#]*)", group), F.lit(""))

    small = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    judged = rows.withColumns({"_host": small, "_path": part(2)}).withColumn("_found", decide("_host", "_path"))
    return (judged.drop("host", "path", "rule", "verdict", "unwanted")
            .withColumns({"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_found.rule"),
                          "verdict": F.col("_found.verdict"), "unwanted": F.col("_found.unwanted")})
            .drop("_host", "_path", "_found"))
