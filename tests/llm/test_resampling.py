"""Importance resampling against hashing every run of words by itself. All texts
are made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from listsync.llm import resampling


def plain_features(text, most_words):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), Counter(crc32(" ".join(words[i:i + k]).encode())
                               for k in range(1, most_words + 1) for i in range(len(words) - k + 1))


@pytest.mark.parametrize("stretch", [1 << 20, 7, 1])
def test_features_equal_hashing_each_run(monkeypatch, stretch):
    monkeypatch.setattr(resampling, "STRETCH", stretch)
    draw = random.Random(stretch)
    texts = [None, "", "-", "É", "x" * 70_000 + " y " + "z" * 63, "a " * 3000]
    texts += ["".join(draw.choices("aB cé,1 \n中 Z", k=draw.choice([1, 5, 40, 300]))) for _ in range(150)]
    for text in texts:
        for most_words in (1, 2, 4):
            found = [*resampling.features(text, most_words)]
            runs = Counter(x for _, crcs in found for x in crcs.tolist())
            assert (sum(n for n, _ in found), runs) == plain_features(text, most_words)


def test_draw_equals_a_plain_one(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(60)], k=draw.choice([0, 5, 25, 80]))) for _ in range(300)]
    texts += [None, "", texts[0], "many " * 20_000]
    target = [" ".join(draw.choices([f"w{i}" for i in range(20)], k=30)) for _ in range(9)] + [None]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, weight int, id string")
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25, buckets=97)

    buckets = [Counter({}) for _ in texts]
    for own, text in zip(buckets, texts):
        for crc, n in plain_features(text, 2)[1].items():
            own[crc % 97] += n
    wanted = Counter(crc % 97 for t in target for crc in plain_features(t, 2)[1].elements())
    everywhere = sum(buckets, Counter())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (everywhere.total() + 97) / ((everywhere[b] + 1) * (wanted.total() + 97))))
            for b in range(97)]
    rows = {}
    for i, own in enumerate(buckets):
        weight = sum(gain[b] * n for b, n in own.items()) // max(1, own.total())
        noise = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5
        rows[i] = [own.total(), weight, weight + math.floor(-1000 * math.log(-math.log(noise / 2 ** 32))), None]
    long = [i for i, t in enumerate(texts) if plain_features(t, 1)[0] >= 20]
    for rank, i in enumerate(sorted(long, key=lambda i: (-rows[i][2], i))[:len(long) // 4], 1):
        rows[i][3] = rank
    assert {r.doc_id: [*r][1:] for r in got.collect()} == rows


def test_the_draw_leans_towards_the_target(spark):
    texts = [(i, ("museum history " if i % 4 == 0 else "engine wheel ") * 15) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([("old museum history " * 200,)], "text string"), 25).where("rank is not null")
    assert sum(r.doc_id % 4 == 0 for r in drawn.collect()) > 80


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(7, "word " * 30)] * 4 + [(None, "word " * 30)], "doc_id int, text string")
    nothing = docs.limit(0)
    assert resampling.resample(nothing, nothing, 25).count() == 0
    assert sorted(r.rank or 0 for r in resampling.resample(docs, nothing, 40).collect()) == [0, 0, 0, 1, 2]
