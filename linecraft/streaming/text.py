"""Streaming corpus results: word counts and the top cleaned bigrams.

Each trigger counts the words or pairs of the newly landed files and publishes
these counts beside the earlier ones (see ``add_counts``), so its cost follows
those files, not the vocabulary.  The file source's offset log makes every
landed file count once, also across restarts.  The top bigrams are derived on
reading from the sums of all pair counts, so words crossing the support
threshold and pairs entering or leaving the top are handled exactly, whatever
order files land in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linecraft.operators import text as ops
from linecraft.session import stored
from linecraft.streaming.folding import add_counts, summed_counts

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
BIGRAM_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("neighbor", T.StringType()),
                              T.StructField("n", T.LongType())])


def word_count_stream(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    return add_counts(stream, state, checkpoint, ops.word_count, ["word"], WORD_SCHEMA, **trigger)


def word_counts(spark: SparkSession, state: str) -> DataFrame:
    return summed_counts(spark, state, ["word"], WORD_SCHEMA)


def top_bigrams_stream(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    return add_counts(stream, state, checkpoint, ops.clean_bigram_counts, ["word", "neighbor"], BIGRAM_SCHEMA, **trigger)


def top_bigrams(spark: SparkSession, state: str, k: int = ops.TOP_K,
                min_total: int = ops.SUPPORT_MIN_TOTAL) -> DataFrame:
    counts = stored(summed_counts(spark, state, ["word", "neighbor"], BIGRAM_SCHEMA), "bigram-counts")
    return ops.top_percent_labels(ops.supported_percent(counts, min_total), k)
