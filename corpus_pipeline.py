"""Prepares a document table for training, from raw texts to packed sequences.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept. All but the last return the columns of ``docs``; the
last returns each document's place in the training sequences. ``run`` writes
each stage's result to the shared work folder, so a lost executor or a restart
never goes back further than one stage.

A document without an id can't be removed by one and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language import UNKNOWN, fit_language_model, predict_languages
from tradelens.llm.mixing import mix_documents
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.passages import repeated_passages, without_passages
from tradelens.llm.queries import pack_documents
from tradelens.llm.storage import stored
from tradelens.llm.vocabulary import default_tokenizer


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``removed``."""
    gone = stored(removed.select(F.col("doc_id").alias("_gone")).distinct(), "removed")
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language and give those without ``lang`` the one found.

    That leaves out null texts and texts without letters. Later stages mix by ``lang``.
    """
    found = stored(predict_languages(docs, fit_language_model(docs)), "languages")
    kept = _without(docs, found.where(F.col("lang_pred") == UNKNOWN))
    # Only texts without a language are joined with what was found.
    named = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.min("lang_pred").alias("_lang"))
    unnamed = kept.where(F.col("lang").isNull()).join(named, F.col("doc_id") == F.col("_doc"), "left").withColumn("lang", F.col("_lang"))
    return kept.where(F.col("lang").isNotNull()).unionByName(unnamed.select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle=3, radius=3)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that were nothing else go."""
    left = without_passages(docs, stored(repeated_passages(docs), "passages"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    mixed = mix_documents(docs, default_tokenizer()).where(~F.col("sampled")).select(F.col("doc_id").alias("_gone"))
    # A fixed share of all documents goes, so no size allows a broadcast for good.
    return docs.join(stored(mixed, "removed").hint("merge"), F.col("doc_id") == F.col("_gone"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
