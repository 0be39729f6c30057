from linecraft.operators import cards as ops
from tests.helpers import landed

DECK = ["S1 S2 S3 S4 S5 S6 S7 S8 S9 S10 S11 S12 S13",
        "H1 H2 H3 H4 H5 H6 H8 H9 H10 H11 H12 H1",
        "D02 D+3 D4 D5 D6 D7 D8 D9 D10 D11 D12 D13"]


def test_missing_cards(spark):
    cards = ops.parse_cards(landed(spark, {"decks/t/scan_1.txt": DECK}))
    assert sorted(tuple(r) for r in ops.missing_cards(cards).collect()) == [("D", 1), ("H", 7), ("H", 13)]


def test_rejects_and_odd_suits(spark):
    # Made-up bad card tokens for the test.
    lines = landed(spark, {"decks/t/s.txt": ["S0 S14 SK S h5 ♠7 Joker H13.0 C-1 H00\tD01"]})
    rejects = [r.token for r in ops.card_token_rejects(lines).orderBy("pos").collect()]
    assert rejects == ["S0", "S14", "SK", "S", "Joker", "H13.0", "C-1", "H00"]
    cards = sorted((r.suit, r.rank, r.pos) for r in ops.parse_cards(lines).collect())
    assert cards == [("D", 1, 10), ("h", 5, 4), ("♠", 7, 5)]


def test_missing_per_deck(spark):
    lines = landed(spark, {"d/a.txt": ["S1 S2"], "d/b.txt": ["S3"]})
    got = ops.missing_cards_per_deck(ops.parse_cards(lines)).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in got} == {"d/a.txt": 11, "d/b.txt": 12}


def test_strict_mode_fails_on_bad_tokens(spark):
    import pytest
    bad = landed(spark, {"d/x.txt": ["S1 SK"]})
    with pytest.raises(Exception, match="not a card"):
        ops.parse_cards(bad, strict=True).collect()
    good = landed(spark, {"d/y.txt": ["S1 H13"]})
    assert ops.parse_cards(good, strict=True).count() == 2
