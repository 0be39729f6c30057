"""Card jobs over the landed ``card_lines`` table, with DuckDB statements of the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linecraft.operators import cards as ops
from linecraft.sinks import write_key_values, write_table
from linecraft.sources import read_landed_lines, read_lines_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines_table(spark, tables, "card_lines")


def parse_cards(spark: SparkSession, tables: str) -> DataFrame:
    return ops.parse_cards(_lines(spark, tables))


def card_token_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return ops.card_token_rejects(_lines(spark, tables))


def missing_cards(spark: SparkSession, tables: str) -> DataFrame:
    return ops.missing_cards(ops.parse_cards(_lines(spark, tables)))


def missing_cards_per_deck(spark: SparkSession, tables: str) -> DataFrame:
    return ops.missing_cards_per_deck(ops.parse_cards(_lines(spark, tables)))


def run_missing_cards_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """``suit<TAB>rank`` lines ordered by suit then rank, plus ``out/rejects``."""
    lines = read_landed_lines(spark, *inputs)
    missing = ops.missing_cards(ops.parse_cards(lines))
    write_key_values(missing, f"{out}/missing", "suit", "rank", order=["suit", "rank"])
    write_table(ops.card_token_rejects(lines), f"{out}/rejects")


CARD_TOKENS_SQL = r"""
WITH tl AS (
  SELECT file_name, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM card_lines
), tok AS (
  SELECT file_name, byte_offset, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos,
         unnest(t) AS token FROM tl
), parsed AS (
  SELECT *, substr(token, 1, 1) AS suit,
         CASE WHEN regexp_full_match(substr(token, 2), '[+-]?[0-9]+')
               AND TRY_CAST(substr(token, 2) AS INTEGER) BETWEEN 1 AND 13
              THEN TRY_CAST(substr(token, 2) AS INTEGER) END AS rank
  FROM tok
), cards AS (SELECT * FROM parsed WHERE rank IS NOT NULL)
"""

PARSE_CARDS_SQL = CARD_TOKENS_SQL + "SELECT file_name, byte_offset, pos, suit, rank FROM cards"

CARD_TOKEN_REJECTS_SQL = CARD_TOKENS_SQL + "SELECT file_name, byte_offset, pos, token FROM parsed WHERE rank IS NULL"

MISSING_CARDS_SQL = CARD_TOKENS_SQL + """
SELECT s.suit, CAST(r.rank AS INTEGER) AS rank
FROM (SELECT DISTINCT suit FROM cards) s, range(1, 14) r(rank)
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.suit = s.suit AND c.rank = r.rank)"""

MISSING_CARDS_PER_DECK_SQL = CARD_TOKENS_SQL + """
SELECT s.file_name, s.suit, CAST(r.rank AS INTEGER) AS rank
FROM (SELECT DISTINCT file_name, suit FROM cards) s, range(1, 14) r(rank)
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.file_name = s.file_name AND c.suit = s.suit AND c.rank = r.rank)"""
