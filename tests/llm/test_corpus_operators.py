"""Each corpus operator against a plain version of itself, on made-up rows that
include nulls, empty and repeated texts, ties and clashing column names."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listsync.llm import (bpe, exact_dedup, language_id, ngram_join, packing, quality, sharding, top_k, url_filter,
                          warc)
from listsync.llm.components import smallest_reachable
from listsync.workspace import new_run_dir

# Made up for these tests.
ODD_TEXTS = [None, "", " ", "\n\t", "a", "a b", "A  b", "a b", "é", "\x1c x", "<|endoftext|> it's 12,5%", "中文 text",
             "word " * 3000, "x" * 5000, "same text", "same text", "same\ttext", "two  spaces\n\nlines \n end "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "here") for i, t in enumerate(ODD_TEXTS)] + [(None, "same text", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, language string").cache()


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


# Exact copies ---------------------------------------------------------------

@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda sha: F.unhex(F.substring(sha, 1, 2)),
                                     lambda sha: F.unhex(F.lit("00"))])
def test_exact_copies_survive_hash_collisions(docs, hash_of):
    found = exact_dedup.find_copies(docs.where("doc_id is not null"), hash_of=hash_of)
    got = rows_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    space = str.maketrans("\t\n\v\f\r", "     ")
    texts = [(t or "").translate(space) for t in ODD_TEXTS]
    texts = [" ".join([*filter(None, t.split(" "))]).join([" " * t.startswith(" "), " " * (t.endswith(" ") and t.strip(" ") != "")])
             for t in texts]
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if other == text]
        assert got[i] == (same[0], len(same), same[0] == i, hashlib.sha256(text.encode()).hexdigest())


def test_dropping_copies_keeps_one_of_each_and_all_columns(docs):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.text for r in left.where("text like 'same%'").collect()) == {"same text": 1}
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


# Sharding -------------------------------------------------------------------

def test_growing_by_a_shard_moves_rows_only_into_it():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    moved = before != after
    assert set(after[moved]) == {16} and 0.04 < moved.mean() < 0.08
    assert np.bincount(before).min() > 1000
    assert set(sharding.jump_hash(keys, 1)) == {0}


def test_slots_are_gapless_for_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([(k, "x") for k in [None, None, 7, 7, *range(200)]], "key bigint, shard string")
    found = sharding.assign_shards(rows, "key", 4)
    slots = {}
    for r in found.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 204


# Web archive ----------------------------------------------------------------

def test_archive_gives_back_every_record(spark):
    pages = [(1, "http://a.example/x y", "same"), (2, "http://b.example/\r\nz", "same"), (3, None, None), (4, "u", ""),
             (5, "u", "Straße " * 50)]
    path = new_run_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, min_bytes=1)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    got = rows_of(warc.read_records(spark, path), warc.record_id("WARC-Record-ID"), "record", "header",
                  warc.header_field("WARC-Type"), warc.record_id("WARC-Refers-To"))
    assert got["2"][2:] == ("revisit", "1") and got["4"][2] == "response"  # empty payloads are below the minimum
    for page, _, html in pages:
        record, header, kind, _ = got[str(page)]
        payload = (html or "").encode()
        head, http, body = bytes(record).split(b"\r\n\r\n", 2)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(hashlib.sha1(payload).digest())
        assert int(fields[b"Content-Length"]) == len(http) + 4 + len(body) - 4
        assert body == (payload if kind == "response" else b"") + b"\r\n\r\n"


# Encoding -------------------------------------------------------------------

def test_ids_and_decoded_text_equal_the_library(docs, spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(bpe.read_vocabulary())
    encoded = bpe.encode(docs.where("doc_id is not null")).withColumn(
        "decoded", bpe.decoded(F.col("token_ids"), spark.sparkContext))
    for i, (ids, text) in rows_of(encoded, "doc_id", "token_ids", "decoded").items():
        expected = library.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids
        assert ids == expected and text == library.decode(expected, skip_special_tokens=False)


# Packing --------------------------------------------------------------------

def test_pieces_hold_the_library_s_tokens(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    pieces = {}
    for r in packing.tokenised_pieces(docs.where("doc_id is not null"), 64).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist() == ids
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [
            sum(x.length for x in own[:k]) for k in range(len(own))]


@pytest.mark.parametrize("rows_per_range", [25_000, 60])
def test_packing_is_gapless_and_close_to_the_bound(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(packing, "ROWS_PER_RANGE", rows_per_range)
    draw = random.Random(2)
    lengths = [min(100, max(1, int(draw.expovariate(1 / 40)))) for _ in range(900)] + [100] * 5
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id bigint, length int")
    sequences = {}
    for r in packing.pack(pieces, 100, "id").collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, lengths[r.piece_id]))
    assert sum(map(len, sequences.values())) == len(lengths)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(sequences) <= 1.05 * math.ceil(sum(lengths) / 100)
    assert packing.pack(pieces.limit(0), 100, "id").count() == 0


# Similarity join ------------------------------------------------------------

def plain_groups(texts, words, percent):
    sets = []
    for text in texts:
        split = (text or "").encode().lower().split()
        size = min(words, len(split))
        sets.append({tuple(split[i:i + size]) for i in range(len(split) - size + 1)} if split else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_common_signatures_are_spread_and_still_meet(spark):
    """Most texts share one long passage; some are copies with an edit."""
    draw = random.Random(4)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(300):
        own = [f"w{draw.randrange(10_000)}" for _ in range(draw.choice([2, 4, 30, 50]))]
        texts += [" ".join(passage + own)] * (i % 9 == 0) + [" ".join(passage + own[:-1] + ["end"])]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(3)
    sizes = Counter(len(ngram_join.shingles(t, 3)) for t in texts)
    signed = ngram_join._signature_rows(df, 3, ngram_join.plan_bands(sizes, 90)).where("id is not null")
    part = F.col("signature").bitwiseAND(ngram_join.PARTS - 1)
    largest = signed.groupBy(F.col("signature") - part).count().agg(F.max("count")).first()[0]
    together = signed.groupBy("signature").count().agg(F.max("count")).first()[0]
    assert largest > 100 and together < largest / 2
    found = ngram_join.near_duplicates(df, "id", words=3, percent=90)
    assert rows_of(found, "id", "n_shingles", "component_id") == plain_groups(texts, 3, 90)


def test_what_gathers_grows_with_the_sets_not_with_what_they_share(spark):
    """Copies of one long text, each with its own edits, share very many signatures."""
    draw = random.Random(6)
    original = [f"w{i}" for i in range(400)]
    for size in (40, 400):
        texts = [" ".join(original)]
        for i in range(size):
            copy = list(original)
            for k in range(5):
                copy[draw.randrange(400)] = f"e{i}-{k}"
            texts.append(" ".join(copy))
        df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(4)
        sizes = Counter(len(ngram_join.shingles(t, 5)) for t in texts)
        found = ngram_join._centres(ngram_join._signature_rows(df, 5, ngram_join.plan_bands(sizes, 80))).where("id is not null")
        assert found.select("id").distinct().count() == len(texts) and found.distinct().count() < 20 * len(texts)


def near_copies(count, edits):
    draw = random.Random(7)
    texts = []
    for i in range(count):
        copy = [f"w{k}" for k in range(400)]
        for k in range(edits):
            copy[draw.randrange(400)] = f"e{i}-{k}"
        texts.append(" ".join(copy))
    return texts


def test_tasks_do_not_repeat_which_sets_look_alike(spark):
    """Near copies share signatures in every task, however many tasks there are."""
    texts = near_copies(200, 2)
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(4)
    nodes = ngram_join._sets(df, 5).withColumn("first", F.col("id"))
    bands = ngram_join.plan_bands(Counter(len(ngram_join.shingles(t, 5)) for t in texts), 80)
    known = ngram_join._known_groups(nodes, ngram_join._alike(nodes))
    assert ngram_join._centres(ngram_join._signature_rows(df, 5, bands, known)).where("id is not null").count() < len(texts)


def test_tasks_do_not_repeat_which_sets_are_equal(spark):
    texts = near_copies(20, 200) * 10
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(4)
    nodes = ngram_join._sets(df, 3).withColumn("first", F.col("id") % 20)
    bands = ngram_join.plan_bands(Counter(len(ngram_join.shingles(t, 3)) for t in texts), 90)
    known = ngram_join._known_groups(nodes, ngram_join._alike(nodes))
    assert ngram_join._centres(ngram_join._signature_rows(df, 3, bands, known)).where("id is not null").count() < len(texts)


def test_rows_to_verify_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 10)
    texts, verified = near_copies(200, 2), []
    for name in ("_with_first_part", "_still_apart"):
        def counted(*args, made=getattr(ngram_join, name)):
            found = made(*args)
            verified.append(found.count())
            return found
        monkeypatch.setattr(ngram_join, name, counted)
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), words=5, percent=80)
    assert {r.component_id for r in found.collect()} == {0} and len(verified) == 2 and sum(verified) < 3 * len(texts)


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1000), (5, 80, 1000), (3, 90, 4)])
def test_join_equals_comparing_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    draw = random.Random(words)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    for size in [1, 2, 3, 5, 9, 10, 11, 19, 40, 90, 250] * 2:
        original = draw.choices(vocabulary, k=size)
        for edits in [0, 0, 1, 1, 1, 2, 3, 5]:
            copy = list(original)
            for _ in range(edits):
                copy[draw.randrange(size)] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = ngram_join.near_duplicates(df, words=words, percent=percent)
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == plain_groups(texts, words, percent)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)] + [(7, 7), (300, 7)]
    found = smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint"))
    assert rows_of(found, "node", "least_id") == {
        **{i: (100,) for i in range(101, 141)}, **{i: (5,) for i in range(200, 260)}, 300: (7,)}


def test_short_words_merge_as_long_ones_do():
    # Made-up merges of few symbols, so that many pairs share a rank.
    draw = random.Random(8)
    ranks, merged = [{} for _ in range(60)], []
    for new in range(4, 60):
        ranks[draw.randrange(new)].setdefault(draw.randrange(new), len(merged))
        merged.append(new)
    for _ in range(2000):
        ids = [draw.randrange(4) for _ in range(draw.randrange(1, 40))]
        assert bpe.merge_few(list(ids), ranks, merged) == bpe.merge_symbols(list(ids), ranks, merged)


# Search ---------------------------------------------------------------------

def test_search_equals_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 70)
    draw = np.random.default_rng(3)
    vectors = draw.integers(-30, 30, (500, 40))
    vectors[100:120] = vectors[99]  # ties
    rows = [(i, v.tolist(), i % 9 == 0) for i, v in enumerate(vectors)]
    rows += [(900, None, True), (901, [1, None], False), (902, [3, 4], True), (903, [1, 1], False), (None, [1, 1], True)]
    found = {}
    df = spark.createDataFrame(rows, "id bigint, vector array<bigint>, asked boolean")
    for r in top_k.search(df, "asked", 5, "id", "vector").orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert found.pop(902) == [(903, 7)]
    for i in range(0, 500, 9):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(500), -scores)) if j != i][:5]
        assert found.pop(i) == [(j, scores[j]) for j in order]
    assert not found


# Classifiers ----------------------------------------------------------------

# Made up: words of two invented languages.
SOUNDS = {"aa": ["the", "ing", "tion", "ough"], "bb": ["schw", "ung", "keit", "zu"]}


def invented(draw, language):
    return " ".join("".join(draw.choices(SOUNDS[language], k=2)) for _ in range(60))


def test_language_is_told_for_unseen_texts(spark, docs):
    draw = random.Random(4)
    seen = spark.createDataFrame([(invented(draw, x), x) for x in SOUNDS for _ in range(30)] + [(None, "aa"), ("x", None)],
                                 "text string, lang string")
    model = language_id.train(seen)
    fresh = [(i, invented(draw, x), x) for i, x in enumerate(list(SOUNDS) * 20)]
    got = language_id.identify(spark.createDataFrame(fresh, "id int, text string, lang string"), model)
    assert all(r.language.lang == r.lang and 0.5 < r.language.score <= 1 for r in got.collect())
    odd = rows_of(language_id.identify(docs, model).where("doc_id < 5"), "doc_id", "language.lang")
    assert [odd[i][0] == "und" for i in range(5)] == [True, True, True, True, False]
    assert {r.language.lang for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_copies_leave_room_for_all_different_texts(spark):
    few = spark.range(40_000).select(F.concat(F.lit("text "), F.col("id") % 400).alias("text"), F.lit("few").alias("lang"))
    one = spark.range(5000).select(F.lit("the same").alias("text"), F.lit("one").alias("lang"))
    sample = language_id.sample_by_label(few.union(one), "text", "lang", 500)
    assert rows_of(sample.groupBy("lang").count(), "lang", "count") == {"few": (400,), "one": (1,)}


def test_documents_stay_where_no_language_is_labelled(docs, spark):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert left.columns == unlabelled.columns
    with_letters = [t for t in [*ODD_TEXTS, "same text"] if t and any(c.isalpha() for c in t)]
    assert Counter(r.text for r in left.collect()) == Counter(with_letters)


def test_wanted_languages_decide_what_stays(spark):
    draw = random.Random(7)
    rows = [(invented(draw, x), x) for x in SOUNDS for _ in range(30)]
    mixed = spark.createDataFrame([*rows, (invented(draw, "aa"), None), (invented(draw, "bb"), None), ("12", None)],
                                  "text string, lang string")
    stays = {wanted: corpus_pipeline.keep_known_languages(spark, mixed, "", wanted).count() for wanted in [None, ("aa",)]}
    assert stays == {None: 62, ("aa",): 31}
    with pytest.raises(ValueError, match="cc"):
        corpus_pipeline.keep_known_languages(spark, mixed, "", ["aa", "cc"])


def test_word_probability_sums_over_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "bab"]
    probs = np.array([0.3, 0.2, 0.1, 0.25, 0.15, language_id.UNKNOWN, 0])

    def total(word):
        return 1.0 if not word else sum(
            probs[pieces.index(word[:k])] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces)

    for group, lattice in language_id.lattices(["abab", "b", "babab"], language_id.PieceKeys(pieces)):
        for i, found in zip(group, lattice.log_probabilities(probs[:, None])[:, 0]):
            assert math.isclose(found, math.log(total(["abab", "b", "babab"][i])))
    long = next(language_id.lattices(["ab" * 2000], language_id.PieceKeys(pieces)))[1]
    assert -4000 < long.log_probabilities(probs[:, None])[0, 0] < -1000  # no underflow


def test_long_words_are_learnt_in_stretches():
    pieces = ["a", "b", "c", "d"]
    short, long = (language_id.fit(Counter({word: 1}), pieces) for word in ["ab" * 20, "ab" * 500])
    assert short[0] > 0.4 and long[0] > 0.49 and long[1] > 0.49 and long[2] < 0.01
    # Made-up sentences without spaces, in two invented languages.
    draw = random.Random(6)
    known = language_id.vocabulary()
    models = [language_id.fit(Counter(language_id.WORD_START + invented(draw, x).replace(" ", "") for _ in range(20)), known)
              for x in SOUNDS]
    scores = language_id.WordScores(known, models)
    for i, x in enumerate(SOUNDS):
        assert (scores.of_texts([invented(draw, x).replace(" ", "") for _ in range(10)]).argmax(axis=1) == i).all()


def test_quality_is_told_for_unseen_texts(spark, docs):
    draw = random.Random(5)
    good = [invented(draw, "aa") + "." for _ in range(80)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), i % 2) for i, t in enumerate(good)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    space = quality.train(table.drop("quality"), table.select("doc_id", "quality").where("doc_id < 60"))
    got = rows_of(quality.score(table.where("doc_id >= 60"), space), "doc_id", "quality_score")
    assert all((s > 0.5) == i % 2 for i, (s,) in got.items())
    assert all(0 <= r.quality_score <= 1 for r in quality.score(docs, space).collect())
    assert quality.train(docs, table.select("doc_id", "quality").limit(0)) is None


def test_url_rules_and_words(spark):
    rules = {"org/": "allow", "ads.org/x": "block", "ads.org/": "allow"}
    urls = [None, "no scheme", "http://ADS.org/xy?q", "http://sub.ads.org/a", "http://bads.org/x", "http://ads.org",
            "http://free-casinobonus.example/", "http://citymuseum.example/news#ads.org/x"]
    table = spark.createDataFrame(list(enumerate(urls)), "id int, url string").withColumn("host", F.lit(1))
    got = rows_of(url_filter.judge(table, rules), "id", "host", "path", "rule", "verdict")
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("ads.org", "/xy", "ads.org/x", "block"),
                   3: ("sub.ads.org", "/a", "ads.org/", "allow"), 4: ("bads.org", "/x", "org/", "allow"),
                   5: ("ads.org", "", None, "allow"), 6: ("free-casinobonus.example", "/", None, "block"),
                   7: ("citymuseum.example", "/news", None, "allow")}
    assert url_filter.Words(bpe.read_vocabulary()).split("citymuseum") == ["city", "museum"]


def test_one_telling_word_blocks_a_host():
    known = url_filter.Filter(bpe.read_vocabulary(), url_filter.UNWANTED, url_filter.ORDINARY)
    for word in ["adult", "nude", "escort", "lottery", "xxx", "casino", "porn", "viagra", "poker"]:
        assert known.unwanted(f"pages.{word}.example", "/", url_filter.PRIOR) > 0.5, word
    for word in ["free", "online", "video", "shop", "via", "from", "education"]:
        assert known.unwanted(f"pages.{word}.example", "/", url_filter.PRIOR) < 0.5, word


def test_names_left_out_of_learning_are_told():
    def part(names, fold, inside):
        return tuple(n for n in names if (zlib.crc32(n.encode()) % 5 == fold) == inside)

    blocked = [0, 0]
    for fold in range(5):
        learnt = url_filter.Filter(bpe.read_vocabulary(), *(part(n, fold, False) for n in (url_filter.UNWANTED, url_filter.ORDINARY)))
        for i, names in enumerate((url_filter.UNWANTED, url_filter.ORDINARY)):
            blocked[i] += sum(learnt.unwanted(n, "/", url_filter.PRIOR) > 0.5 for n in part(names, fold, True))
    assert blocked[0] > 0.75 * len(url_filter.UNWANTED) and blocked[1] < 0.04 * len(url_filter.ORDINARY)
