"""Co-occurrence jobs over the landed ``corpus_lines`` table.

The ``*_SQL`` constants state the same results in DuckDB SQL; tests compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import cooccurrence as ops
from linecraft.operators import word_vectors as vectors
from linecraft.sinks import require_new, write_key_values, write_table
from linecraft.sources import landed_before, read_landed_lines, read_lines_table

# Landing time that splits the corpus into two shards for the stripe merge.
SHARD_SPLIT = "2006-07-01 00:00:00"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines_table(spark, tables, "corpus_lines")


def line_words(spark: SparkSession, tables: str) -> DataFrame:
    return ops.line_words(_lines(spark, tables))


def cooccurrence_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cooccurrence_counts(_lines(spark, tables))


def cooccurrence_marginals(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cooccurrence_marginals(_lines(spark, tables))


def cooccurrence_relative_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cooccurrence_relative_frequency(_lines(spark, tables))


def cooccurrence_stripes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cooccurrence_stripes(_lines(spark, tables))


def merge_stripes(spark: SparkSession, tables: str) -> DataFrame:
    """Stripes of the files landed before the split, merged with those of the rest."""
    lines = _lines(spark, tables)
    early = lines.where(landed_before(lines, SHARD_SPLIT))
    late = lines.where(~landed_before(lines, SHARD_SPLIT))
    return ops.merge_stripes(ops.cooccurrence_stripes(early), ops.cooccurrence_stripes(late))


def top_neighbor_per_word(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_neighbor_per_word(_lines(spark, tables))


def top_cooccurrence_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_cooccurrence_pairs(_lines(spark, tables))


def top_cooccurrence_stripes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_cooccurrence_stripes(_lines(spark, tables))


def top_cooccurrence_pairs_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_cooccurrence_pairs_sampled(_lines(spark, tables))


def word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Fifty numbers per frequent word, alike for words that share lines with the same words."""
    return vectors.word_vectors(_lines(spark, tables))


def word_associations(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 pairs of words that share lines most beyond chance."""
    return ops.word_associations(_lines(spark, tables))


# Whole jobs with outputs ------------------------------------------------------

def run_pairs_job(spark: SparkSession, folder: str, name: str, out: str, k: int = ops.TOP_K) -> None:
    """Top-k pairs of the line table ``folder/name`` as ``word<TAB>neighbor`` lines in rank order."""
    top = ops.top_cooccurrence_pairs(read_landed_lines(spark, f"{folder}/{name}"), k)
    write_key_values(top, out, "word", "neighbor", order=["rank"])


def run_stripes_job(spark: SparkSession, folder: str, name: str, out: str, k: int = ops.TOP_K) -> None:
    """The same pairs through stripes, written the same way."""
    top = ops.top_cooccurrence_stripes(read_landed_lines(spark, f"{folder}/{name}"), k)
    write_key_values(top, out, "word", "neighbor", order=["rank"])


def run_stored_stripes_job(spark: SparkSession, inputs: Sequence[str], out: str, k: int = ops.TOP_K) -> None:
    """Top-k pairs of stored stripe tables ``(word, stripe)``, merged, as ``word<TAB>neighbor`` lines in rank order."""
    require_new(spark, out)
    top = ops.top_pairs_of_stripes(*[spark.read.parquet(path) for path in inputs], k=k)
    write_key_values(top, out, "word", "neighbor", order=["rank"])


def store_stripes(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """The stripes of line tables as a table that later jobs merge and rank."""
    write_table(ops.cooccurrence_stripes(read_landed_lines(spark, *inputs)), out)


def stripes_as_text(stripes: DataFrame) -> DataFrame:
    """A stripe map rendered as key-sorted ``b:3,c:2`` text, for stable comparisons."""
    entries = F.array_sort(F.map_entries("stripe"))
    return stripes.withColumn("stripe", F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit(":"), e["value"].cast("string"))), ","))


# DuckDB statements of the same results -----------------------------------------

LINE_WORDS_BASE_SQL = r"""
WITH w AS (
  SELECT file_name, byte_offset,
         list_filter(string_split(line, ' '), lambda x: regexp_full_match(x, '[A-Za-z0-9_]+')) AS ws
  FROM corpus_lines
), lw AS (
  SELECT file_name, byte_offset, word, CAST(count(*) AS INTEGER) AS c, CAST(any_value(nw) AS INTEGER) AS words
  FROM (SELECT file_name, byte_offset, len(ws) AS nw, unnest(ws) AS word FROM w)
  GROUP BY file_name, byte_offset, word
), cc AS (
  SELECT a.word AS word, b.word AS neighbor, sum(CAST(a.c AS BIGINT) * b.c)::BIGINT AS n
  FROM lw a JOIN lw b ON a.file_name = b.file_name AND a.byte_offset = b.byte_offset AND a.word <> b.word
  GROUP BY a.word, b.word
), tot AS (
  SELECT word, sum(CAST(c AS BIGINT) * (words - c))::BIGINT AS total FROM lw GROUP BY word
), crf AS (
  SELECT word, neighbor, n, total, CAST(n AS DOUBLE) / total AS rf FROM cc JOIN tot USING (word)
)
"""

LINE_WORDS_SQL = LINE_WORDS_BASE_SQL + "SELECT file_name, byte_offset, word, c, words FROM lw"

COOCCURRENCE_COUNTS_SQL = LINE_WORDS_BASE_SQL + "SELECT word, neighbor, n FROM cc"

COOCCURRENCE_MARGINALS_SQL = LINE_WORDS_BASE_SQL + "SELECT word, total FROM tot"

COOCCURRENCE_RELATIVE_FREQUENCY_SQL = LINE_WORDS_BASE_SQL + "SELECT word, neighbor, n, total, rf FROM crf"

TOP_NEIGHBOR_PER_WORD_SQL = LINE_WORDS_BASE_SQL + """
SELECT word, neighbor, n, total, rf FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, neighbor) AS r FROM crf) WHERE r = 1"""

TOP_COOCCURRENCE_PAIRS_SQL = LINE_WORDS_BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rf DESC, word DESC, neighbor DESC) AS INTEGER) AS rank,
       word, neighbor, n, total, rf
FROM (SELECT * FROM crf ORDER BY rf DESC, word DESC, neighbor DESC LIMIT 100)"""

TOP_COOCCURRENCE_STRIPES_SQL = TOP_COOCCURRENCE_PAIRS_SQL

WORD_ASSOCIATIONS_SQL = LINE_WORDS_BASE_SQL + """
, n AS (SELECT count(*) AS n FROM w WHERE len(ws) > 0
), one AS (SELECT word, count(*) AS k FROM lw GROUP BY word
), two AS (
  SELECT a.word AS word, b.word AS neighbor, count(*) AS ab
  FROM lw a JOIN lw b ON a.file_name = b.file_name AND a.byte_offset = b.byte_offset AND a.word < b.word
  GROUP BY a.word, b.word
), t AS (
  SELECT two.word, two.neighbor, x.k AS a, y.k AS b, ab, n
  FROM two JOIN one x ON x.word = two.word JOIN one y ON y.word = two.neighbor, n
  WHERE CAST(ab AS HUGEINT) * n > CAST(x.k AS HUGEINT) * y.k
), s AS (
  SELECT word, neighbor, a AS lines_word, b AS lines_neighbor, ab AS lines_both, round(2 * (
    ab * ln(ab / (CAST(a AS DOUBLE) * b / n))
    + CASE WHEN a > ab THEN (a - ab) * ln((a - ab) / (CAST(a AS DOUBLE) * (n - b) / n)) ELSE 0 END
    + CASE WHEN b > ab THEN (b - ab) * ln((b - ab) / (CAST(n - a AS DOUBLE) * b / n)) ELSE 0 END
    + CASE WHEN n - a - b + ab > 0 THEN (n - a - b + ab) * ln((n - a - b + ab) / (CAST(n - a AS DOUBLE) * (n - b) / n)) ELSE 0 END), 3) AS score
  FROM t
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, word, neighbor) AS INTEGER) AS rank, *
FROM (SELECT * FROM s ORDER BY score DESC, word, neighbor LIMIT 100)"""
