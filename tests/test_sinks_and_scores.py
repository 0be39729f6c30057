import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linecraft.operators import scores as ops
from linecraft.plans.flights import run_cancel_job, run_carrier_job
from linecraft.plans.scores import write_score_file_reports
from linecraft.sinks import write_key_values, write_report
from linecraft.sources import read_key_values, read_landed_lines, read_text_files
from linecraft.sources.landed import spread
from tests.helpers import landed
from tests.test_flights import HEADER, ROWS, flight


def _text_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out += fh.read().split("\n")[:-1]
    return out


def test_key_values_round_trip_keeps_odd_keys(spark, scratch):
    df = spark.createDataFrame([("PA (1)", 1.5), ("NA", 2.0), ('"q"', 34.0), ("", 0.25), ("x ", 1e-4)],
                               "key string, value double")
    out = os.path.join(scratch, "kv")
    write_key_values(df, out, "key", "value")
    assert _text_lines(out) == ["\t0.25", '"q"\t34.0', "NA\t2.0", "PA (1)\t1.5", "x \t1.0E-4"]
    back = read_key_values(read_text_files(spark, out))
    assert sorted((r.key, r.value) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(AnalysisException):
        write_key_values(df, out, "key", "value")


def test_text_files_get_byte_offsets(spark, scratch):
    path = os.path.join(scratch, "f.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("é a\n\nb\n")
    rows = [(r.byte_offset, r.line) for r in read_text_files(spark, path).orderBy("byte_offset").collect()]
    assert rows == [(0, "é a"), (5, ""), (6, "b")]


def test_line_ends_marks_and_split_files(spark, scratch):
    files = {"ends.txt": b"a\rb\r\n\r\n\x0bc\xe2\x80\xa8d\n\re\r", "mark.txt": b"\xef\xbb\xbfa\nb", "empty.txt": b"",
             "long.txt": "".join(f"é{i}\n" * (i % 3 + 1) for i in range(3000)).encode()}
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = {name: [] for name in files}
        for row in read_text_files(spark, scratch).orderBy("byte_offset").collect():
            got[os.path.basename(row.file_name)].append((row.byte_offset, row.line))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got["ends.txt"] == [(0, "a"), (2, "b"), (5, ""), (7, "\x0bc\u2028d"), (14, ""), (15, "e")]
    assert got["mark.txt"] == [(3, "a"), (5, "b")] and got["empty.txt"] == []
    assert len(got["long.txt"]) == 6000
    assert all(files["long.txt"][at:at + len(line.encode()) + 1] == f"{line}\n".encode() for at, line in got["long.txt"])


def test_stored_stripes_are_ranked_like_the_corpus(spark, scratch):
    from linecraft.plans import cooccurrence as jobs
    texts = {"one": ["the cat sat", "a cat"], "two": ["the dog sat", "a dog a cat"]}
    for name, lines in texts.items():
        landed(spark, {f"corpus/{name}/b/d.txt": lines}).write.parquet(os.path.join(scratch, f"{name}.parquet"))
        jobs.store_stripes(spark, [os.path.join(scratch, f"{name}.parquet")], os.path.join(scratch, f"{name}-stripes"))
    jobs.run_stored_stripes_job(spark, [os.path.join(scratch, f"{name}-stripes") for name in texts], os.path.join(scratch, "top"))
    landed(spark, {f"{name}.txt": lines for name, lines in texts.items()}).write.parquet(os.path.join(scratch, "all"))
    jobs.run_pairs_job(spark, scratch, "all", os.path.join(scratch, "pairs"))
    assert _text_lines(os.path.join(scratch, "top")) == _text_lines(os.path.join(scratch, "pairs")) != []
    with pytest.raises(FileExistsError):
        jobs.run_stored_stripes_job(spark, [os.path.join(scratch, "one-stripes")], os.path.join(scratch, "top"))


def test_whole_jobs_write_results_and_reports(spark, scratch):
    src = os.path.join(scratch, "in1")
    landed(spark, {"ontime/a.csv": [HEADER] + [flight(*r) for r in ROWS]}).write.parquet(src)
    run_carrier_job(spark, [src], os.path.join(scratch, "carrier"))
    assert _text_lines(os.path.join(scratch, "carrier", "rates")) == ["AA\t0.6666666666666666", "PA (1)\t0.0",
                                                                    "UA\t1.0"]
    report = _text_lines(os.path.join(scratch, "carrier", "report"))
    assert report[0] == "The highest probability for being on schedule:" and report[1] == "UA\t1.0"
    run_cancel_job(spark, [src], os.path.join(scratch, "cancel"))
    assert _text_lines(os.path.join(scratch, "cancel", "report")) == [
        "The most common reason for flight cancellations:", "A\t2"]


def test_report_sink_refuses_overwrite(spark, scratch):
    rep = spark.createDataFrame([(2, "b"), (1, "a")], "line_no int, line string")
    out = os.path.join(scratch, "rep")
    write_report(rep, out)
    assert _text_lines(out) == ["a", "b"]
    with pytest.raises(AnalysisException):
        write_report(rep, out)


def score_lines(spark):
    # Made-up result files for the test, with an empty key and an unreadable line.
    return landed(spark, {
        "results/carrier/run_1/part-r-00000": ["AA\t0.5", "BB\t0.75", "CC\t0.5", "DD\t0.9", "\t0.1", "bad"],
        "results/airport/run_2/part-r-00000": ["JFK\t34.0"],
        "results/reason/run_3/part-r-00000": ["A\t5", "B\t7", "C\t7", "NA\t1"],
    })


def test_score_file_ranking(spark):
    lines = score_lines(spark)
    rows = read_key_values(lines)
    ext = {(r.file_name.split("/")[1], r.side, r.rank): r.key for r in ops.score_file_extremes(rows).collect()}
    assert ext[("carrier", "highest", 1)] == "DD" and ext[("carrier", "lowest", 1)] == ""
    assert ext[("carrier", "lowest", 2)] == "AA" and ext[("carrier", "lowest", 3)] == "CC"
    assert ext[("airport", "highest", 1)] == "JFK" and ("airport", "highest", 2) not in ext
    top = [tuple(r) for r in ops.score_file_top_key(rows).collect()]
    assert top == [("results/reason/run_3/part-r-00000", "B", 7)]


def test_score_file_reports(spark, scratch):
    lines = score_lines(spark)
    reports = ops.score_file_reports(lines, read_key_values(lines))
    by_file = {}
    for r in reports.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name.split("/")[1], []).append(r.line)
    assert by_file["reason"] == ["The most common reason for flight cancellations:", "B\t7"]
    assert by_file["airport"] == ["The longest average taxi time per flight:", "JFK\t34.0",
                                  "The shortest average taxi time per flight:", "JFK\t34.0"]
    assert by_file["carrier"][1:4] == ["DD\t0.9", "BB\t0.75", "AA\t0.5"]
    out = os.path.join(scratch, "reports")
    write_score_file_reports(reports, out)
    assert len([d for d in os.listdir(out) if d.startswith("file_name=")]) == 3


def test_spread_keeps_rows(spark, scratch):
    src = os.path.join(scratch, "one")
    landed(spark, {"a": ["x"] * 50}).coalesce(1).write.parquet(src)
    lines = read_landed_lines(spark, src)
    assert spread(lines).count() == 50
    assert spread(lines).select(F.sum("byte_offset")).first()[0] == sum(range(0, 100, 2))


def test_path_readers(spark, scratch):
    from linecraft.sources import read_flights, read_key_value_files
    csv = os.path.join(scratch, "ontime.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write("\n" + HEADER + "\n" + "\n".join(flight(*r) for r in ROWS) + "\n")
    assert read_flights(spark, csv, raw_text=True).count() == len(ROWS)
    out = os.path.join(scratch, "counts")
    counts = spark.createDataFrame([("A", 3), ("", 1)], "key string, value bigint")
    write_key_values(counts, out, "key", "value")
    got = read_key_value_files(spark, out, value_type="bigint")
    assert sorted((r.key, r.value) for r in got.collect()) == [("", 1), ("A", 3)]


def test_every_whole_job_writes_its_outputs(spark, scratch):
    from linecraft.plans import cards as card_jobs
    from linecraft.plans import cooccurrence as co_jobs
    from linecraft.plans import flights as flight_jobs
    from linecraft.plans import text as text_jobs
    flights_in = os.path.join(scratch, "flights")
    landed(spark, {"ontime/a.csv": [HEADER] + [flight(*r) for r in ROWS]}).write.parquet(flights_in)
    corpus_in = os.path.join(scratch, "corpus_lines.parquet")
    landed(spark, {"corpus/news/b/d.txt": ["the cat, a dog", "the cat sat", "the dog"]}).write.parquet(corpus_in)
    decks_in = os.path.join(scratch, "decks")
    landed(spark, {"decks/t/s.txt": ["S1 S2 H3 SK"]}).write.parquet(decks_in)

    flight_jobs.run_taxi_job(spark, [flights_in], os.path.join(scratch, "taxi"))
    assert _text_lines(os.path.join(scratch, "taxi", "means")) == ["JFK\t20.0", "LAX\t6.0", "ORD\t9.0"]
    assert _text_lines(os.path.join(scratch, "taxi", "report"))[1] == "JFK\t20.0"
    flight_jobs.load_flight_files(spark, [flights_in], os.path.join(scratch, "load"))
    assert spark.read.parquet(os.path.join(scratch, "load", "flights")).count() == len(ROWS)

    text_jobs.run_word_count_job(spark, [corpus_in], os.path.join(scratch, "wc"))
    assert _text_lines(os.path.join(scratch, "wc")) == ["a\t1", "cat\t1", "cat,\t1", "dog\t2", "sat\t1", "the\t3"]
    text_jobs.run_bigram_frequency_job(spark, [corpus_in], os.path.join(scratch, "rf"))
    assert _text_lines(os.path.join(scratch, "rf"))[0] == "a\tdog\t1\t1\t1.0"
    text_jobs.run_top_bigrams_job(spark, [corpus_in], os.path.join(scratch, "top"))
    assert _text_lines(os.path.join(scratch, "top")) == []

    co_jobs.run_pairs_job(spark, scratch, "corpus_lines.parquet", os.path.join(scratch, "pairs"), k=2)
    co_jobs.run_stripes_job(spark, scratch, "corpus_lines.parquet", os.path.join(scratch, "stripes"), k=2)
    assert _text_lines(os.path.join(scratch, "pairs")) == _text_lines(os.path.join(scratch, "stripes"))
    assert len(_text_lines(os.path.join(scratch, "pairs"))) == 2

    card_jobs.run_missing_cards_job(spark, [decks_in], os.path.join(scratch, "cards"))
    missing = _text_lines(os.path.join(scratch, "cards", "missing"))
    assert missing[:2] == ["H\t1", "H\t2"] and missing[-1] == "S\t13" and len(missing) == 23
    assert spark.read.parquet(os.path.join(scratch, "cards", "rejects")).count() == 1
    with pytest.raises(AnalysisException):
        text_jobs.run_word_count_job(spark, [corpus_in], os.path.join(scratch, "wc"))


def test_flight_jobs_from_lines_and_from_the_typed_table(spark, scratch):
    from linecraft.plans import flights as jobs
    row = flight(*ROWS[0]).split(",")
    nameless, odd_flag = list(row), list(row)
    nameless[8], odd_flag[21] = "", "1.0"  # made-up faults: no carrier code, a flag that is no integer
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "typed")
    landed(spark, {"ontime/a.csv": [HEADER, *(flight(*r) for r in ROWS), ",".join(nameless), ",".join(odd_flag)]}).write.parquet(source)
    jobs.load_flight_files(spark, [source], table)
    for name, job in (("carrier", jobs.run_carrier_job), ("taxi", jobs.run_taxi_job), ("cancel", jobs.run_cancel_job)):
        reports = []
        for kind, data in (("lines", source), ("table", f"{table}/flights")):
            out = os.path.join(scratch, f"{name}-{kind}")
            job(spark, [data], out)
            reports.append(_text_lines(os.path.join(out, "report")))
            with pytest.raises(FileExistsError):
                job(spark, [data], out)
        assert reports[0] == reports[1]
        if name == "carrier":
            assert sum(line.startswith("\t") for line in reports[0]) >= 1 and "" not in reports[0]
    assert spark.read.parquet(os.path.join(scratch, "cancel-lines", "rejects")).count() == 1


def test_text_folder_to_word_counts(spark, scratch):
    from linecraft.__main__ import JOBS
    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as file:
        file.write("the cat\nthe dog\n")
    JOBS["land-text"][0](spark, [folder], os.path.join(scratch, "lines"))
    JOBS["word-count"][0](spark, [os.path.join(scratch, "lines")], os.path.join(scratch, "counts"))
    assert _text_lines(os.path.join(scratch, "counts")) == ["cat\t1", "dog\t1", "the\t2"]
