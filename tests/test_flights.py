import pytest
from pyspark.sql import functions as F

from linecraft.operators import flights as ops
from linecraft.operators.forecast import late_arrival_forecast
from linecraft.operators.network import airport_importance
from linecraft.plans.flights import airport_report, cancel_report, carrier_report
from linecraft.sources import flight_data_lines, flight_row_rejects, parse_flights, scheduled_flights
from linecraft.streaming.flights import _cancel_delta, _month_delta
from tests.helpers import landed

HEADER = ",".join(f"h{i}" for i in range(29))


def flight(carrier, arr_delay, origin, dest, taxi_in, taxi_out, cancelled, code, year="2005", month="3"):
    f = ["0"] * 29
    f[0], f[1] = year, month
    f[8], f[14], f[16], f[17] = carrier, arr_delay, origin, dest
    f[19], f[20], f[21], f[22] = taxi_in, taxi_out, cancelled, code
    return ",".join(f)


# Made-up flights for the test; the odd spellings (" 5", "5.0", "PA (1)") are deliberate.
ROWS = [
    ("AA", "5", "JFK", "LAX", "4", "20", "0", ""),
    ("AA", "6", "JFK", "ORD", "0", "30", "0", ""),
    ("AA", "-10", "LAX", "JFK", "10", "NA", "0", ""),
    ("UA", "NA", "ORD", "JFK", "NA", "50", "1", "B"),
    ("UA", "0", "ORD", "LAX", "8", "12", "0", ""),
    ("PA (1)", "45", "LAX", "ORD", "6", "0", "0", ""),
    ("DL", "NA", "SEA", "JFK", "NA", "NA", "1", "A"),
    ("DL", "", "SEA", "JFK", "NA", "NA", "1", "A"),
    ("UA", " 5", "SEA", "JFK", "NA", "NA", "1", "B"),
    ("UA", "5.0", "SEA", "JFK", "NA", "NA", "1", "NA"),
    ("UA", "NA", "SEA", "JFK", "NA", "NA", "1", ""),
]


@pytest.fixture
def flights(spark):
    lines = landed(spark, {
        "ontime/2005/03/a.csv": [HEADER] + [flight(*r) for r in ROWS[:6]],
        # A file that starts with a blank line: its header is the next line.
        "ontime/2005/03/b.csv": ["", HEADER] + [flight(*r) for r in ROWS[6:]] + ["   "],
    })
    return lines


def test_headers_and_blank_lines_are_dropped(flights):
    assert parse_flights(flights).count() == 11


def test_late_headers_without_broadcast(spark, flights):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert parse_flights(flights).count() == 11
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_airport_importance_equals_power_iteration(spark):
    routes = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("C", "A"), ("B", "D"), ("", "A")]
    names = sorted({name for route in routes for name in route})
    share = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        new = dict.fromkeys(names, 0.0)
        for name in names:
            onward = [dest for origin, dest in routes if origin == name]
            for dest in onward:
                new[dest] += 0.85 * share[name] / len(onward)
            for dest in names:
                new[dest] += (0.15 if onward else 1.0) * share[name] / len(names)
        share = new
    got = airport_importance(spark.createDataFrame(routes, "origin string, dest string"))
    assert {row.airport: row.importance for row in got.collect()} == pytest.approx(share, rel=1e-6)
    assert airport_importance(spark.createDataFrame([], "origin string, dest string")).count() == 0


def test_forecast_learns_from_earlier_days_and_knows_no_airport_list(spark):
    # Made-up plans: flights from one airport are always late.
    plans = [("f", i, i % 31 + 1, 60 if i % 2 else 0, "1", "2", "8", "AA", "3", "BAD" if i % 2 else "OK", "X") for i in range(620)]
    plans.append(("f", 999, 25, 0, "1", "2", "8", "new", "3", "new", "new"))
    schema = "file_name string, byte_offset long, day int, arr_delay int, month string, weekday string, departure string, carrier string, duration string, origin string, dest string"
    got = {row.byte_offset: row for row in late_arrival_forecast(spark.createDataFrame(plans, schema)).collect()}
    assert set(got) == {i for i in range(620) if i % 31 + 1 > 21} | {999}
    assert all((row.p_on_time > 0.5) == (row.on_time == 1) for i, row in got.items() if i != 999) and 0 < got[999].p_on_time < 1
    nothing = late_arrival_forecast(spark.createDataFrame(plans[-1:], schema)).collect()
    assert [row.p_on_time for row in nothing] == [0.5]


def test_carrier_rates(flights):
    got = {r.carrier: r.on_time_rate for r in ops.carrier_on_time_rate(parse_flights(flights)).collect()}
    assert got == pytest.approx({"AA": 2 / 3, "UA": 1.0, "PA (1)": 0.0})


def test_taxi_means_keep_the_asymmetry(flights):
    got = {r.airport: r.mean_taxi for r in ops.airport_taxi_mean(parse_flights(flights)).collect()}
    assert got == pytest.approx({"JFK": 20.0, "LAX": 6.0, "ORD": 9.0})


def test_cancel_codes_are_literal_and_ties_go_to_smallest(flights):
    counts = ops.cancel_reason_counts(parse_flights(flights))
    assert {(r.cancel_code, r.n) for r in counts.collect()} == {("A", 2), ("B", 2), ("NA", 1), ("", 1)}
    assert [tuple(r) for r in ops.top_cancel_reason(counts).collect()] == [("A", 2)]


def test_rejects(spark):
    lines = landed(spark, {"f.csv": [HEADER, flight("AA", "1", "X", "Y", "1", "1", "1.0", ""),
                                     "2005,3,1", flight("AA", "1", "X", "Y", "1", "1", "0", "")]})
    got = sorted((r.reason, r.byte_offset > 0) for r in flight_row_rejects(lines).collect())
    assert got == [("bad_flag", True), ("short", True)]
    typed = parse_flights(lines).orderBy("byte_offset").collect()
    assert [r.cancelled for r in typed] == [None, None, 0]
    assert typed[1].carrier == "" and typed[1].flight_month is not None


def test_odd_integers_and_months(spark):
    # Made-up malformed fields for the test.
    lines = landed(spark, {"f.csv": [HEADER,
                                     flight("AA", "+7", "X", "Y", "1", "1", "0", "", "2005", "13"),
                                     flight("AA", "99999999999", "X", "Y", "1", "1", "0", "", "x", "1"),
                                     flight("AA", "−5", "X", "Y", "1", "1", "0", "", "2004", "12")]})
    rows = parse_flights(lines).orderBy("byte_offset").collect()
    assert [r.arr_delay for r in rows] == [7, None, None]
    assert [str(r.flight_month) for r in rows] == ["None", "None", "2004-12-01"]


def test_extremes_with_fewer_than_three(spark):
    rates = spark.createDataFrame([("B", 0.5), ("A", 0.5)], "carrier string, on_time_rate double")
    got = [tuple(r) for r in ops.carrier_on_time_extremes(rates).orderBy("side", "rank").collect()]
    assert got == [("highest", 1, "A", 0.5), ("highest", 2, "B", 0.5),
                   ("lowest", 1, "A", 0.5), ("lowest", 2, "B", 0.5)]


def test_reports_format(spark):
    rates = spark.createDataFrame([("AA", 1.0), ("UA", 0.0001), ("DL", 2 / 3), ("PA (1)", 0.5)],
                                  "carrier string, on_time_rate double")
    lines = [r.line for r in carrier_report(rates).orderBy("line_no").collect()]
    assert lines == ["The highest probability for being on schedule:", "AA\t1.0", "DL\t0.6666666666666666",
                     "PA (1)\t0.5", "The lowest probability for being on schedule:", "UA\t1.0E-4", "PA (1)\t0.5",
                     "DL\t0.6666666666666666"]
    means = spark.createDataFrame([("JFK", 34.0)], "airport string, mean_taxi double")
    assert [r.line for r in airport_report(means).orderBy("line_no").collect()] == [
        "The longest average taxi time per flight:", "JFK\t34.0",
        "The shortest average taxi time per flight:", "JFK\t34.0"]
    counts = spark.createDataFrame([("B", 54904), ("A", 54330)], "cancel_code string, n bigint")
    assert [r.line for r in cancel_report(counts).orderBy("line_no").collect()] == [
        "The most common reason for flight cancellations:", "B\t54904"]
    empty = spark.createDataFrame([], "cancel_code string, n bigint")
    assert [r.line_no for r in cancel_report(empty).collect()] == [1]


def test_taxi_percentiles_are_exact_on_small_groups(spark, flights):
    got = {r.airport: (r.movements, r.p50, r.p90)
           for r in ops.airport_taxi_percentiles(parse_flights(flights)).collect()}
    # JFK: out 20, in 10, out 30; LAX: in 4, in 8 (exact ranks ceil(q * movements)).
    assert got["JFK"] == (3, 20, 30)
    assert got["LAX"] == (2, 4, 8)


def test_month_rates_use_flight_month(flights):
    got = ops.carrier_month_on_time_rate(parse_flights(flights)).where(F.col("carrier") == "AA").collect()
    assert [(str(r.flight_month), r.flights) for r in got] == [("2005-03-01", 3)]


def test_strict_cancel_flag(spark):
    lines = landed(spark, {"f.csv": [HEADER, flight("AA", "1", "X", "Y", "1", "1", "1.0", "A")]})
    with pytest.raises(Exception, match="not an integer"):
        ops.cancelled_flights(parse_flights(lines), strict=True).collect()
    assert ops.cancelled_flights(parse_flights(lines)).count() == 0


def test_delay_causes_and_routes(spark):
    from linecraft.sources import parse_delay_causes
    row = flight("AA", "40", "JFK", "LAX", "5", "5", "0", "").split(",")
    row[24:29] = ["10", "NA", "20", "0", "10"]
    plain = flight("AA", "1", "JFK", "LAX", "5", "5", "0", "").split(",")
    plain[24:29] = ["NA"] * 5
    lines = landed(spark, {"f.csv": [HEADER, ",".join(row), ",".join(plain)]})
    got = [tuple(r) for r in ops.carrier_delay_cause_minutes(parse_delay_causes(lines)).collect()]
    assert got == [("AA", 1, 10, None, 20, 0, 10)]
    routes = [tuple(r) for r in ops.route_on_time_rate(parse_flights(lines)).collect()]
    assert routes == [("JFK", "LAX", 2, 0.5)]


def _py_int(text):
    import re
    if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31:
        return int(text)
    return None


def test_parser_matches_plain_python(spark):
    import datetime as dt
    import random
    rnd = random.Random(5)
    # Made-up field values for the test, malformed ones included.
    values = ["0", "5", "-7", "+3", "007", " 5", "5.0", "", "NA", "−5", "99999999999", "2147483647", "b", "ZP (1)"]
    files = {}
    for f in range(4):
        body = ["" if f == 3 else HEADER] + ([HEADER] if f == 3 else [])
        for _ in range(60):
            n = rnd.choice([29, 29, 29, 30, 12, 1, 0])
            body.append(" " * rnd.randint(0, 2) if n == 0 else ",".join(rnd.choice(values) for _ in range(n)))
        files[f"ontime/2004/0{f + 1}/x.csv"] = body
    got = {(r.file_name, r.byte_offset): tuple(r)[2:] for r in parse_flights(landed(spark, files)).collect()}
    expected = {}
    for name, body in files.items():
        offset, seen_header = 0, False
        for line in body:
            here, offset = offset, offset + len(line.encode()) + 1
            if line.strip(" \t") == "":
                continue
            if not seen_header:
                seen_header = True
                continue
            f = line.split(",")
            t = (lambda i: f[i] if i < len(f) else "")
            y, m = _py_int(t(0)), _py_int(t(1))
            month = dt.date(y, m, 1) if y is not None and m is not None and 1 <= y <= 9999 and 1 <= m <= 12 else None
            expected[(name, here)] = (t(8), t(16), t(17), _py_int(t(14)), _py_int(t(19)), _py_int(t(20)),
                                      _py_int(t(21)), t(22), month)
    assert got == expected


def test_headers_are_found_wherever_they_stand(spark):
    """Behind a byte order mark, a blank first line or long blank lines; a file of blanks has none."""
    row = flight(*ROWS[0])
    table = landed(spark, {"first": [HEADER, row], "second": ["", HEADER, row, row], "deep": ["   \t ", "", " " * 40, HEADER, "", row], "blank": ["", "  ", "      "], "only": [HEADER]})
    marked = table.where("file_name = 'first'").selectExpr("'marked' AS file_name", "byte_offset + 3 AS byte_offset", "line", "landed_at")
    data = flight_data_lines(table.union(marked))
    assert sorted((r["file_name"], r["line"]) for r in data.collect()) == [("deep", row), ("first", row), ("marked", row), ("second", row), ("second", row)]


def test_text_is_read_once_where_files_start_with_their_header(spark, scratch):
    landed(spark, {"a": [HEADER, flight(*ROWS[0])], "b": [HEADER, flight(*ROWS[1])]}).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    plan = flight_data_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [_month_delta, _cancel_delta, flight_row_rejects, scheduled_flights])
def test_each_line_is_split_once(spark, scratch, job):
    landed(spark, {"ontime/2005/01/a.csv": ["header", "2005,1,1"]}).write.parquet(f"{scratch}/lines")
    flights = job(spark.read.parquet(f"{scratch}/lines"))
    dated = flights.where("departs > 0 and arrives > departs") if "departs" in flights.columns else flights
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1


def test_a_batch_keeps_cancelled_flights_and_rejects_alone(spark):
    lines = landed(spark, {"ontime/2005/01/a.csv": [HEADER, flight(*ROWS[0]), flight(*ROWS[3]), "2005,1"]})
    assert sorted((r.cancel_code, r.reason) for r in _cancel_delta(lines).collect()) == [("", "short"), ("B", None)]
