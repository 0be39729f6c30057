"""From raw documents to training tokens, in stages that are each stored before the next one reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm import decontamination, line_dedup, queries, simhash, token_codec, toxicity
from linecraft.llm.common import table
from linecraft.session import checkpoint_root, fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents predicted toxic."""
    return toxicity.without_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that at least five documents share; ``n_chars`` follows the text.  Null texts stay null."""
    cleaned = line_dedup.drop_shared_lines(docs, line_dedup.index_lines(docs))
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.length(text)).otherwise(F.col("row.n_chars")).cast("long")}
    return cleaned.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that benchmark passages take up by a twentieth or more."""
    return decontamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every text that is left, and the text they decode to."""
    return token_codec.encode_and_decode(docs, queries.tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is written as Parquet to a fresh folder under spark.checkpoint.dir, so a lost
    executor costs a part of one stage at most.
    """
    docs, root = table(spark, sf_dir, "documents"), checkpoint_root(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = fresh_folder(root, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        at = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
