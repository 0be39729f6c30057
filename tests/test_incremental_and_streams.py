import datetime as dt
import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from linecraft.operators import flights as fops
from linecraft.operators import text as tops
from linecraft.plans import incremental as inc
from linecraft.sinks import commits
from linecraft.sources import parse_flights
from linecraft.streaming import flights as sf
from linecraft.streaming import text as st
from linecraft.streaming.folding import landed_lines_stream
from tests.helpers import landed
from tests.test_flights import HEADER, ROWS, flight

T0 = dt.datetime(2006, 1, 1)


def corpus_files(spark):
    files = {f"corpus/news/b/doc_{i}.txt": [f"w{i} the cat", "the the dog", ""] for i in range(6)}
    times = {name: T0 + dt.timedelta(days=10 * i) for i, name in enumerate(files)}
    return landed(spark, files, times)


def table_of(lines, scratch, parts=1):
    path = os.path.join(scratch, "landed lines")
    lines.repartition(parts, "file_name").write.parquet(path)
    return [path]


@mock.patch.object(inc, "COMPACT_EVERY", 2)
def test_word_counts_resume_after_a_stop(spark, scratch):
    lines = corpus_files(spark)
    state, table = os.path.join(scratch, "wc"), table_of(lines, scratch)
    assert inc.update_word_counts(spark, table, state, "2006-01-15")
    with mock.patch.object(commits, "commit", side_effect=RuntimeError("stopped")):
        with pytest.raises(RuntimeError):
            inc.update_word_counts(spark, table, state, "2006-02-01")
    assert inc.update_word_counts(spark, table, state, "2006-02-01")
    assert inc.update_word_counts(spark, table, state)
    assert not inc.update_word_counts(spark, table, state)
    assert commits.latest_base(spark, state) is not None
    got = sorted(tuple(r) for r in inc.word_counts_table(spark, state).collect())
    assert got == sorted(tuple(r) for r in tops.word_count(lines).collect())


def test_flight_load_appends_each_file_once(spark, scratch):
    files = {f"ontime/2005/0{i}/f.csv": [HEADER] + [flight(*r) for r in ROWS] for i in range(1, 5)}
    times = {name: T0 + dt.timedelta(days=i) for i, name in enumerate(files)}
    lines = landed(spark, files, times)
    state, table = os.path.join(scratch, "fl"), table_of(lines, scratch)
    inc.load_new_flight_files(spark, table, state, "2006-01-02 12:00:00")
    inc.load_new_flight_files(spark, table, state)
    inc.load_new_flight_files(spark, table, state)
    got = sorted(tuple(r) for r in inc.flight_table(spark, state).collect())
    assert got == sorted(tuple(r) for r in parse_flights(lines).collect())


def test_a_run_reads_text_only_where_new_files_lie(spark, scratch):
    first, second = (os.path.join(scratch, name) for name in ("one", "two"))
    lines = corpus_files(spark)
    lines.where("file_name < 'corpus/news/b/doc_3'").coalesce(1).write.parquet(first)
    lines.where("file_name >= 'corpus/news/b/doc_3'").coalesce(1).write.parquet(second)
    state, read = os.path.join(scratch, "wc"), []
    inc.update_word_counts(spark, [first], state)
    count = tops.word_count
    with mock.patch.object(tops, "word_count", lambda new: read.extend(new.inputFiles()) or count(new)):
        inc.update_word_counts(spark, [first, second], state)
    assert any("/two/" in path for path in read) and not any("/one/" in path for path in read)
    assert sorted(map(tuple, inc.word_counts_table(spark, state).collect())) == sorted(map(tuple, count(lines).collect()))


def test_stripes_upsert(spark, scratch):
    lines = corpus_files(spark)
    state, table = os.path.join(scratch, "st"), table_of(lines, scratch)
    inc.update_stripes(spark, table, state, "2006-01-25")
    inc.update_stripes(spark, table, state)
    got = {r.word: (dict(r.stripe), r.total) for r in inc.stripes_table(spark, state).collect()}
    assert got["the"][1] == sum(got["the"][0].values())
    assert got["dog"][0] == {"the": 12}


def test_stored_stripes_hold_each_pair_once(spark, scratch):
    state, table = os.path.join(scratch, "st"), table_of(landed(spark, {"a": ["x y", "z y x"], "b": ["y x"]}), scratch)
    inc.update_stripes(spark, table, state)
    written = spark.read.option("recursiveFileLookup", "true").parquet(*[commits.run_path(state, c.run_id, "data") for c in commits.commits(spark, state)])
    assert {tuple(r) for r in written.collect()} == {("x", "y", 3), ("x", "z", 1), ("y", "z", 1)}
    assert {r.word: (r.stripe, r.total) for r in inc.stripes_table(spark, state).collect()} == {
        "x": ({"y": 3, "z": 1}, 4), "y": ({"x": 3, "z": 1}, 4), "z": ({"x": 1, "y": 1}, 2)}


def test_streams_survive_a_failed_batch(spark, scratch):
    files = {f"ontime/2005/0{i}/f.csv": [HEADER] + [flight(*r) for r in ROWS] for i in range(1, 4)}
    lines = landed(spark, files)
    src, state, ckpt = (os.path.join(scratch, p) for p in ("landing", "state", "ckpt"))
    lines.where("file_name < 'ontime/2005/02'").coalesce(1).write.mode("append").parquet(src)
    sf.cancel_reason_counts_stream(landed_lines_stream(spark, src, 1), state, ckpt).awaitTermination()
    lines.where("file_name >= 'ontime/2005/02'").repartition(2, "file_name").write.mode("append").parquet(src)
    with mock.patch.object(commits, "commit", side_effect=RuntimeError("stopped")):
        with pytest.raises(StreamingQueryException):
            sf.cancel_reason_counts_stream(landed_lines_stream(spark, src, 1), state, ckpt).awaitTermination()
    sf.cancel_reason_counts_stream(landed_lines_stream(spark, src, 1), state, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in sf.cancel_reason_counts(spark, state).collect())
    assert got == sorted(tuple(r) for r in fops.cancel_reason_counts(parse_flights(lines)).collect())


def test_word_count_stream_with_compaction(spark, scratch):
    lines = corpus_files(spark)
    src, state, ckpt = (os.path.join(scratch, p) for p in ("in", "state", "ckpt"))
    for name in sorted(r.file_name for r in lines.select("file_name").distinct().collect()):
        lines.where(lines.file_name == name).coalesce(1).write.mode("append").parquet(src)
    st.word_count_stream(landed_lines_stream(spark, src, 1), state, ckpt, compact_every=2).awaitTermination()
    assert commits.latest_base(spark, state) is not None
    got = sorted(tuple(r) for r in st.word_counts(spark, state).collect())
    assert got == sorted(tuple(r) for r in tops.word_count(lines).collect())
    # One more file after a restart: only its words change, and the total still matches.
    extra = landed(spark, {"corpus/wiki/b/late.txt": ["the end"]}, {"corpus/wiki/b/late.txt": T0})
    extra.write.mode("append").parquet(src)
    st.word_count_stream(landed_lines_stream(spark, src, 1), state, ckpt, compact_every=2).awaitTermination()
    got = sorted(tuple(r) for r in st.word_counts(spark, state).collect())
    assert got == sorted(tuple(r) for r in tops.word_count(lines.unionByName(extra)).collect())


def test_word_count_stream_restarts_after_a_stop_behind_publishing(spark, scratch):
    lines = corpus_files(spark)
    src, state, ckpt = (os.path.join(scratch, p) for p in ("in", "state", "ckpt"))
    lines.coalesce(1).write.parquet(src)
    publish = commits.commit

    def publish_and_stop(*args):
        publish(*args)
        raise RuntimeError("stopped")

    with mock.patch.object(commits, "commit", publish_and_stop), pytest.raises(StreamingQueryException):
        st.word_count_stream(landed_lines_stream(spark, src), state, ckpt).awaitTermination()
    st.word_count_stream(landed_lines_stream(spark, src), state, ckpt).awaitTermination()
    assert sorted(map(tuple, st.word_counts(spark, state).collect())) == sorted(map(tuple, tops.word_count(lines).collect()))


def test_one_of_two_writers_publishes(spark, scratch):
    state = os.path.join(scratch, "state")
    with mock.patch.object(commits, "commits", return_value=[]):
        assert [commits.commit(spark, state, run, 1) for run in ("a", "b")] == [True, False]
    assert commits.commits(spark, state) == [commits.Commit(1, "a")]


def test_a_trigger_publishes_the_counts_of_its_own_files(spark, scratch):
    src, state, ckpt = (os.path.join(scratch, p) for p in ("in", "state", "ckpt"))
    for text in ("b a b a", "a b"):
        landed(spark, {f"{text}.txt": [text]}).write.mode("append").parquet(src)
        query = st.word_count_stream(landed_lines_stream(spark, src), state, ckpt)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    last = commits.commits(spark, state)[-1]
    assert sorted(map(tuple, spark.read.parquet(commits.run_path(state, last.run_id, "added")).collect())) == [("a", 1), ("b", 1)]
    assert sorted(map(tuple, st.word_counts(spark, state).collect())) == [("a", 3), ("b", 3)]
