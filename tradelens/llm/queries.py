"""The corpus operators applied to the whole tables of a data folder.

Each function takes ``(spark, data_dir)``; the folder holds the Parquet tables
``documents``, ``labels``, ``embeddings`` and ``pages``. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language import fit_language_model, predict_languages
from tradelens.llm.license_notices import find_licenses
from tradelens.llm.mixing import mix_documents
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.packing import pack_pieces, token_pieces
from tradelens.llm.quality import fit_quality, judge_quality
from tradelens.llm.token_files import read_token_files, write_token_files
from tradelens.llm.top_products import sparse_rows, top_inner_products
from tradelens.llm.url_rules import judge_urls
from tradelens.llm.vocabulary import default_tokenizer
from tradelens.session import new_work_dir

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    rows = sparse_rows(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = top_inner_products(rows.where(F.col("id") % 100 == 0), rows, k=10)
    return found.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    return judge_quality(docs, fit_quality(docs, _table(spark, data_dir, "labels"))).withColumnRenamed("score", "quality")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them, by a hash of the id, is never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Places of the documents' pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = token_pieces(docs, default_tokenizer(), 4096)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 4096)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decisions that bring sources, languages and topics to their target shares."""
    return mix_documents(_table(spark, data_dir, "documents"), default_tokenizer())


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as binary token files and list them as read back."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, default_tokenizer())
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names: by phrases alone (base) and with close copies of notices."""

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    found, phrases = F.col("found"), F.filter("found", lambda f: f["kind"] == "phrase")
    starts = F.transform(phrases, lambda f: f["first_word"])
    best = F.array_max(F.transform(found, lambda f: f["similarity"]))
    return find_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"),
    )
