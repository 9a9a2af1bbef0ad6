"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the standard tables, and returns a DataFrame. Every stage but the
last returns the columns of its input. :func:`run` writes what each returns and
reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync.llm import exact_dedup, language_id, ngram_join, quality
from listsync.llm.jobs import GOOD_QUALITY, pack_documents
from listsync.llm.staging import staged

NEAR_WORDS, NEAR_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str,
                         wanted: Collection[str] | None = None) -> DataFrame:
    """Keep documents in the ``wanted`` languages, by default all that the labels
    teach. By default only documents without text or without letters are dropped:
    any other is in one of the languages learnt, whatever its score.

    Where no document is labelled with its language, none is learnt, and every
    document with a letter stays. A wanted language without labels is an error.
    """
    model = language_id.train(docs)
    if missing := set(wanted or ()) - model.keys():
        raise ValueError(f"no labelled documents in: {', '.join(sorted(missing))}")
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    into = _unused(docs, "language")
    found, lang = language_id.identify(docs, model, into=into), F.col(f"{into}.lang")
    return found.where(lang != language_id.UNDETERMINED if wanted is None else lang.isin(*wanted)).select(*_columns(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    space = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    into = _unused(docs, "quality")
    return quality.score(docs, space, into=into).where(F.col(into) >= GOOD_QUALITY).select(*_columns(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates (80% of 5-word shingles), keep the
    document with the smallest id."""
    return ngram_join.drop_near_duplicates(docs, words=NEAR_WORDS, percent=NEAR_PERCENT)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c.replace('`', '``')}`" for c in docs.columns]


def run(spark: SparkSession, data_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``. ``languages`` are those
    to keep, by default all; see :func:`keep_known_languages`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        options = {"wanted": languages} if stage is keep_known_languages else {}
        docs = staged(stage(spark, docs, data_dir, **options), "pipeline-" + name.replace(" ", "-"))
    return docs
