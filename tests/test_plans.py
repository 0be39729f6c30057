"""Plan shape: Spark built-ins only, bounded top-k, pruned scans."""

import os

import pytest

from linecraft.plans import cards, cooccurrence, flights, scores, text


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [(flights, "carrier_on_time_rate"), (flights, "airport_taxi_report"), (text, "top_bigrams"),
        (text, "bigram_relative_frequency"), (cooccurrence, "top_cooccurrence_pairs"),
        (cooccurrence, "cooccurrence_stripes"), (cards, "missing_cards"), (scores, "score_file_reports")]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, data_root, mod, name):
    plan = physical(getattr(mod, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("mod,name", [(text, "top_bigrams"), (cooccurrence, "top_cooccurrence_pairs"),
                                      (cooccurrence, "top_cooccurrence_stripes")])
def test_global_top_k_is_bounded(spark, data_root, mod, name):
    assert "TakeOrderedAndProject" in physical(getattr(mod, name)(spark, os.path.join(data_root, "sf0.001")))


def test_text_scans_read_only_the_line(spark, data_root):
    plan = physical(text.word_count(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def test_per_file_top_k_is_limited_before_the_shuffle(spark, data_root):
    df = scores.score_file_extremes(spark, os.path.join(data_root, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = physical(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["top_bigrams", "bigram_relative_frequency", "supported_bigram_percent"])
def test_shares_come_from_stored_pair_counts(spark, data_root, name):
    assert "corpus_lines" not in physical(getattr(text, name)(spark, os.path.join(data_root, "sf0.001")))
