"""Card deck scans: parse ``<suit><rank>`` tokens and find the missing ranks.

A token is a card when everything after its first code point (the suit) is
an optional sign and ASCII digits worth 1 to 13.  Suits are exact code
points, so 'h' and '♠' are suits of their own.  The ranks seen per suit are
kept as a 13-bit mask (``bit_or``), a fixed-size aggregation state that
merges map-side; a suit holding a third of all cards costs the same as any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions import parse_int, tokens

MAX_RANK = 13  # ranks run 1..13 in every suit
LINE_ID = ("file_name", "byte_offset")


def _token_table(lines: DataFrame) -> DataFrame:
    toks = lines.select(*LINE_ID, F.posexplode(tokens("line")).alias("pos", "token"))
    rank = parse_int(F.expr("substr(token, 2)"))
    return toks.select(*LINE_ID, F.col("pos").cast("int").alias("pos"), "token",
                       F.substring("token", 1, 1).alias("suit"),
                       F.when(rank.between(1, MAX_RANK), rank).alias("rank"))


def parse_cards(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(file_name, byte_offset, pos, suit, rank)``: one row per card token (duplicates kept).

    Tokens that are not cards are set aside (see ``card_token_rejects``); with
    ``strict`` the job fails on the first one instead.
    """
    table = _token_table(lines)
    if strict:
        # The check sits in the rank that is returned, so it cannot be pruned away.
        bad = F.concat(F.lit("not a card: '"), F.col("token"), F.lit("' in "), F.col("file_name"))
        table = table.withColumn("rank", F.coalesce(F.col("rank"), F.raise_error(bad).cast("int")))
    return (table.where(F.col("rank").isNotNull())
            .select(*LINE_ID, "pos", "suit", "rank"))


def card_token_rejects(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, pos, token)``: every token that is not a valid card."""
    return (_token_table(lines).where(F.col("rank").isNull())
            .select(*LINE_ID, "pos", "token"))


def _missing(mask: Column) -> Column:
    return F.filter(F.sequence(F.lit(1), F.lit(MAX_RANK)),
                    lambda r: mask.bitwiseAND(F.pow(F.lit(2), r).cast("int")) == 0)


def missing_ranks(cards: DataFrame, *group: str) -> DataFrame:
    """``(*group, rank)``: ranks 1..13 absent from each group that has at least one card."""
    seen = cards.groupBy(*group).agg(F.bit_or(F.pow(F.lit(2), F.col("rank")).cast("int")).alias("mask"))
    return (seen.select(*group, F.explode(_missing(F.col("mask"))).alias("rank"))
            .withColumn("rank", F.col("rank").cast("int")))


def missing_cards(cards: DataFrame) -> DataFrame:
    """``(suit, rank)``: for each suit seen anywhere, the ranks never seen with it."""
    return missing_ranks(cards, "suit")


def missing_cards_per_deck(cards: DataFrame) -> DataFrame:
    """``(file_name, suit, rank)``: per deck (file) and suit present in it, its missing ranks."""
    return missing_ranks(cards, "file_name", "suit")
