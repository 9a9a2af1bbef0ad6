"""The corpus jobs and the pipeline on a small folder of tables, against plain
versions. All documents are made up for these tests."""

import os
import random
import tempfile
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from listsync.llm import bpe, jobs, packing

ODD = [None, "", " ", "12 34", " a\x1cb", "x" + " " * 300_000 + "y", "\n" * 300_000, "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["".join(draw.choices(["ta", "ri", "mo", "ken", "su"], k=3)) for _ in range(400)]
    found = [" ".join(draw.choices(words, k=draw.choice([60, 200, 900]))) + "." for _ in range(60)]
    near = found[0].replace(" ", " new ", 1)
    return [*found, found[3], found[4].replace(" ", "\n"), near, *ODD]


@pytest.fixture(scope="module")
def folder(spark, texts):
    """The given texts and, from id 1000, as many labelled ones; those shouted are poor."""
    path, draw = tempfile.mkdtemp(prefix="listsync-corpus-"), random.Random(9)
    learnt = [" ".join("".join(draw.choices(["ta", "ri", "mo", "ken", "su"], k=3)) for _ in range(90)) for _ in range(80)]
    learnt = [t.upper().replace(" ", "!! ") if i % 2 else t + "." for i, t in enumerate(learnt)]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(1000 + i, t, "aa") for i, t in enumerate(learnt)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    # Names that the stages use themselves must not matter.
    docs = docs.selectExpr("*", "'s' source", "1 label", "2 language", "3 quality", "4 _id")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1000 + i, 1 - i % 2) for i in range(80)], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    docs.limit(0).write.parquet(f"{path}/empty/documents.parquet")
    spark.read.parquet(f"{path}/labels.parquet").limit(0).write.parquet(f"{path}/empty/labels.parquet")
    return path


def test_packed_documents_hold_the_library_s_tokens(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    pieces, sequences = {}, {}
    for r in jobs.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for n, piece in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (piece.piece, piece.start) == (n, at)
            at += piece.length
            assert piece.ids_crc32 == crc32(ids[piece.start:at].tobytes())
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 2048)
    for placed in sequences.values():
        placed.sort(key=lambda r: r.offset)
        assert [r.offset for r in placed] == np.cumsum([0, *(r.length for r in placed)]).tolist()[:-1]
        assert sum(r.length for r in placed) <= 2048


def test_round_trip_of_odd_texts(spark, folder, texts):
    library = Tokenizer.from_str(bpe.read_vocabulary())
    got = {r.doc_id: r.n_tokens for r in jobs.token_round_trip(spark, folder).collect()}
    for i, text in enumerate(texts):
        assert got[i] == len(library.encode(text or "", add_special_tokens=False).ids), i


def test_shards_follow_the_published_jump_hash(spark, folder):
    rows = jobs.document_shards(spark, folder).collect()
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 16) for r in rows) and len({r.shard for r in rows}) == 16


def test_poor_documents_score_low(spark, folder):
    rows = [r for r in jobs.quality_scores(spark, folder).collect() if r.doc_id >= 1000]
    assert all(r.predicted == 1 - r.doc_id % 2 for r in rows) and any(r.held_out for r in rows)


def test_the_pipeline_keeps_one_of_each_clean_document(spark, folder, texts):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    # Copies, the near copy and texts without letters go; so do the poor ones.
    assert set(range(60)) <= kept and not kept & {60, 61, 62, 63, 64, 65, 66, 69}
    assert not any(i % 2 for i in kept if i >= 1000)
    assert {i for i in range(1000, 1080, 2)} <= kept


@pytest.mark.parametrize("job", [jobs.packed_documents, jobs.near_duplicates, jobs.document_shards, jobs.quality_scores,
                                 jobs.languages, jobs.token_round_trip, jobs.exact_copies, corpus_pipeline.run])
def test_empty_tables_give_no_rows(spark, folder, job):
    assert job(spark, f"{folder}/empty").count() == 0
