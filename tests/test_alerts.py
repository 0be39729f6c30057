"""Delay alerts raised by a stream of landed files that stops and restarts."""

import datetime as dt

from linecraft.streaming.alerts import airport_delay_alerts_stream, raised_alerts
from linecraft.streaming.folding import landed_lines_stream
from tests.helpers import landed


def flight(number, delay, dest="AAA", day=3):
    fields = ["2004", "1", str(day), "6", "900", "900", "1000", "1000", "XX", str(number), "T1", "60", "60", "50", str(delay), "0", "BBB", dest, "300", "5", "9", "0", "", "0"]
    return ",".join(fields + ["NA"] * 5)


def test_alerts_are_raised_once(spark, scratch):
    def run(files):
        times = {name: dt.datetime(2004, 1, day) + dt.timedelta(days=more) for name, (day, more, _) in files.items()}
        landed(spark, {name: ["header", *lines] for name, (_, _, lines) in files.items()}, times).write.mode("append").parquet(f"{scratch}/landing")
        airport_delay_alerts_stream(landed_lines_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        return sorted(tuple(row) for row in raised_alerts(spark, f"{scratch}/out").collect())

    late = [flight(i, 30) for i in range(4)]
    # Repeated lines count once, so four flights are known; 5 minutes are not late.
    assert run({"a": (5, 0, late + late), "b": (6, 0, [flight(i, 5, "CCC") for i in range(9)])}) == []
    # Two files that land together count together; the repeat from the stopped run adds nothing.
    alert = ("AAA", dt.date(2004, 1, 3), dt.datetime(2004, 1, 8), 6, 5)
    assert run({"c": (8, 0, [flight(9, 6), late[0]]), "d": (8, 0, [flight(10, -3)]), "e": (9, 0, [flight(i, 0) for i in range(20, 40)])}) == [alert]
    # An alert stays as it was; files that land over 60 days later count no more.
    too_late = [flight(i, 30, "DDD") for i in range(9)]
    assert run({"f": (10, 0, [flight(50, 99)]), "g": (3, 61, too_late)}) == [alert]
    assert run({"h": (3, 62, too_late + [flight(i, 30, "DDD", 20) for i in range(5)])}) == [
        alert, ("DDD", dt.date(2004, 1, 20), dt.datetime(2004, 1, 3) + dt.timedelta(days=62), 5, 5)]


def test_state_grows_with_months_not_with_days(spark, scratch):
    airports, days = [f"A{i:02d}" for i in range(40)], range(1, 21)
    lines = ["header", *[flight(i, 30 if i < 3 or name == "A07" else 0, name, day) for name in airports for day in days for i in range(5 if day % 2 else 4)]]
    landed(spark, {"a": lines}, {"a": dt.datetime(2004, 1, 25)}).write.parquet(f"{scratch}/landing")
    query = airport_delay_alerts_stream(landed_lines_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    kept = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert 0 < kept <= 32
    found = {(r.airport, r.day.day, r.flights, r.late) for r in raised_alerts(spark, f"{scratch}/out").collect()}
    assert found == {(name, day, 5, 5 if name == "A07" else 3) for name in airports for day in days if day % 2}
