"""Jobs over stored result files (``score_lines``), with DuckDB statements of the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linecraft.operators import scores as ops
from linecraft.sources import read_key_values as _read_kv
from linecraft.sources import read_landed_lines, read_lines_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines_table(spark, tables, "score_lines")


def read_key_values(spark: SparkSession, tables: str) -> DataFrame:
    return _read_kv(_lines(spark, tables)).select("file_name", "byte_offset", "key", "value")


def score_file_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.score_file_extremes(_read_kv(_lines(spark, tables)))


def score_file_top_key(spark: SparkSession, tables: str) -> DataFrame:
    return ops.score_file_top_key(_read_kv(_lines(spark, tables)))


def score_file_reports(spark: SparkSession, tables: str) -> DataFrame:
    lines = _lines(spark, tables)
    return ops.score_file_reports(lines, _read_kv(lines))


def run_score_reports_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """The ranked report of every stored result file in ``inputs``, which are line tables."""
    lines = read_landed_lines(spark, *inputs)
    write_score_file_reports(ops.score_file_reports(lines, _read_kv(lines)), out)


def write_score_file_reports(reports: DataFrame, out: str) -> None:
    """One report text file per result file, under ``out/file_name=<escaped name>/``.

    Rows are clustered by file and sorted by line number, so each report is
    written whole by one task and reads back in line order.
    """
    (reports.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("errorifexists").partitionBy("file_name").text(out))


KEY_VALUES_SQL = r"""
WITH kv AS (
  SELECT file_name, byte_offset, string_split(line, chr(9)) AS p FROM score_lines
), rows AS (
  SELECT file_name, byte_offset, p[1] AS key, p[2] AS value_text,
         CAST(p[2] AS DOUBLE) AS value
  FROM kv WHERE len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
), ranked AS (
  SELECT *, string_split(file_name, '/')[2] AS kind FROM rows
)
"""

READ_KEY_VALUES_SQL = KEY_VALUES_SQL + "SELECT file_name, byte_offset, key, value FROM rows"

SCORE_FILE_EXTREMES_SQL = KEY_VALUES_SQL + """
SELECT * FROM (
  SELECT file_name, 'highest' AS side,
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY value DESC, key) AS INTEGER) AS rank, key, value
  FROM ranked WHERE kind IN ('carrier', 'airport')
  UNION ALL
  SELECT file_name, 'lowest',
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY value ASC, key) AS INTEGER), key, value
  FROM ranked WHERE kind IN ('carrier', 'airport')) WHERE rank <= 3"""

SCORE_FILE_TOP_KEY_SQL = KEY_VALUES_SQL + """
SELECT file_name, key, CAST(value AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY value DESC, key) AS r
  FROM ranked WHERE kind = 'reason') WHERE r = 1"""
