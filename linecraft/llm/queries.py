"""The text operators applied to whole tables in a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm import (collocations, decontamination, licenses, line_dedup, quality, repeated_text, secret_scan, simhash, token_alignment, token_codec,
                           toxicity, vector_search)
from linecraft.llm.common import table


def fold(folds: int) -> Column:
    """A fixed fold for every doc_id, so that held-out rows stay held out in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document repeat earlier text of 100 bytes or more, and a digest of the rest."""
    cut = repeated_text.drop_repeated_text(table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document loses because at least five documents share them, and a digest of the rest."""
    docs = table(spark, tables, "documents")
    cleaned = line_dedup.drop_shared_lines(docs, line_dedup.index_lines(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches, and all places including owner-specific credentials."""
    found = secret_scan.scan_secrets(table(spark, tables, "documents"))
    matched = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.listed(matched), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(table(spark, tables, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.find_licenses(table(spark, tables, "documents"))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, held_out = table(spark, tables, "documents"), fold(3) == 1
    model = quality.train_quality(docs, table(spark, tables, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The number and digests of each document's SentencePiece ids and of the text they decode to."""
    return token_codec.token_digests(table(spark, tables, "documents"), tokenizer())


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = vector_search.whole_numbers(table(spark, tables, "embeddings"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and which items it holds."""
    found = decontamination.contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxicity_model(docs: DataFrame, tables: str) -> toxicity.ToxicityModel:
    """Learned from four fifths of the labels."""
    return toxicity.train_toxicity(docs, table(docs.sparkSession, tables, "labels").where(fold(5) != 0))


def toxic_texts(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document and the number of its toxic passages."""
    docs = table(spark, tables, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, tables))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "n_passages")


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each text, and how far the tokens that end together are usual partners."""
    return token_alignment.compare_tokenizers(table(spark, tables, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer())


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables, "documents"), least=100, longest=5, top=2000)
