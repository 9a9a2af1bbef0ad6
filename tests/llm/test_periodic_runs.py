"""Periodic runs against a comparison of every word at every lag. All texts are
made up for these tests."""

import random

from listsync.llm import jobs, periodic_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            smallest = not any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > at and len(stretch) >= max(6, 4 * period) and smallest:
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def invented(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 3, 30]))) for _ in range(draw.choice([0, 1, 5, 6, 7, 20, 90]))]
    for _ in range(draw.randrange(4)):
        at, block = draw.randrange(len(words) + 1), draw.choice([1, 2, 3, 7, 12])
        words[at:at] = words[at:at + block] * draw.choice([3, 4, 9])
    return words


def test_runs_equal_comparing_all_lags():
    draw = random.Random(1)
    for _ in range(400):
        texts = [invented(draw) for _ in range(3)]
        assert periodic_runs.runs_of([[w.encode() for w in t] for t in texts]) == [plain_runs(t) for t in texts]


def test_long_texts_end_soon():
    draw = random.Random(2)
    for words in ([b"a", b"b"] * 150_000, [b"x"] * 300_000):
        assert len(periodic_runs.runs_of([words])[0]) == 1
    assert periodic_runs.runs_of([[b"%d" % draw.randrange(300) for _ in range(300_000)]]) == [[]]


def test_odd_rows_and_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TOGETHER", 30)
    texts = [None, "", " \n", "a", "go " * 6, "x a b\ta b\na b a b a y", "A a A a A a A a", "é é é é é é ", "a b " * 3]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts * 2)], "doc_id int, text string, periodic string")
    found = periodic_runs.find_runs(rows.withColumnRenamed("periodic", "runs"))
    assert found.columns == ["doc_id", "text", "runs", "periodic"]
    got = {r.doc_id: ([tuple(x) for x in r.periodic.runs], r.periodic.collapsed) for r in found.collect()}
    want = [([], ""), ([], ""), ([], ""), ([], "a"), ([(0, 6, 1)], "go"), ([(1, 9, 2)], "x a b y"), ([(0, 8, 2)], "A a"),
            ([], "é é é é é é "), ([], "a b a b a b")]
    assert got == dict(enumerate(want * 2))
    assert periodic_runs.find_runs(rows.limit(0)).count() == 0


def test_the_run_with_the_most_repeats_is_stated(spark):
    text = " ".join(["a b c"] * 5 + ["x"] + ["d e"] * 4 + ["d y"] + ["f"] * 6 + ["g"] * 6)
    row = jobs.periodic_run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (4, 26, 6, 1, 6000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)
