"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.session import checkpoint_root

#: A-Z in lower case, nothing else changed; for column expressions.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there.

    Later steps then read rows that outlive any executor instead of computing
    them again.  Only a local session may lack the folder; it gets its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        root = checkpoint_root(df.sparkSession)
        if root is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="linecraft-checkpoint-"))
    return df.checkpoint()


def per_text(schema: str, prepare: Callable[[], Callable[[str], tuple]]) -> Callable[[str], Column]:
    """A column function that maps each whole text to one struct of ``schema``.

    ``prepare`` runs once per task and returns the function of one text.
    A null text counts as the empty text.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = prepare()
        for texts in batches:
            yield pd.DataFrame([of_text(text or "") for text in texts], columns=names)

    return apply


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the untouched input row in ``row``, so no added column can clash."""
    return docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"), "doc_id", "text")
