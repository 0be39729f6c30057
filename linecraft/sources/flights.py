"""Flight on-time extracts: landed CSV lines to a typed flight table.

Each landed file starts with a header, which is its first line holding a
character other than space or tab.  The header and every blank line are
skipped.  Every other line is split on each comma (no quoting) and read by
position; a field missing from a short line reads as ''.  String columns keep
odd values literally ('NA', '', case and spaces); integer columns are null
unless the field is an optional sign followed only by ASCII digits that fit
32 bits.

Headers are found from the first bytes of each file, so the text is read once; only headers below a
blank first line are kept and joined, so the data lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions import is_blank, parse_int, path_segment
from linecraft.session import stored

# Field positions (0-based) in the 29-column on-time layout.
YEAR, MONTH = 0, 1
CARRIER, ARR_DELAY, DEP_DELAY, ORIGIN, DEST = 8, 14, 15, 16, 17
TAXI_IN, TAXI_OUT, CANCELLED, CANCEL_CODE = 19, 20, 21, 22
FIELD_COUNT = 29
# Minutes of delay by cause: carrier, weather, national air system, security, late aircraft.
DELAY_CAUSES = {"d_carrier": 24, "d_weather": 25, "d_nas": 26, "d_security": 27, "d_late_aircraft": 28}
# Fields known before departure, as the forecast uses them.
PLANNED = {"month": 1, "weekday": 3, "departure": 5, "carrier": 8, "duration": 12, "origin": 16, "dest": 17}
DAY = 2

FLIGHT_COLUMNS = [
    "file_name", "byte_offset", "carrier", "origin", "dest", "arr_delay",
    "taxi_in", "taxi_out", "cancelled", "cancel_code", "flight_month",
]


#: The first line starts at 0, or at 3 behind a byte order mark.
FIRST_BYTES = 3


def late_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset)`` of the headers that do not stand at offset 0.

    Lines further down are only read if the first bytes of some file hold nothing but blanks.
    """
    text_at = F.min(F.when(~is_blank(F.col("line")), F.col("byte_offset"))).alias("byte_offset")
    first = stored(lines.where(F.col("byte_offset") <= FIRST_BYTES).groupBy("file_name").agg(text_at)
                   .where(F.col("byte_offset").isNull() | (F.col("byte_offset") > 0)), "first-lines")
    blank = first.where(F.col("byte_offset").isNull()).select("file_name")
    found = first.where(F.col("byte_offset").isNotNull())
    if blank.isEmpty():
        return found
    below = lines.where(F.col("byte_offset") > FIRST_BYTES).join(blank, "file_name", "left_semi").groupBy("file_name").agg(text_at)
    return found.unionByName(stored(below.where(F.col("byte_offset").isNotNull()), "late-headers"))


def flight_data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of landed flight files: headers and blank lines removed.

    A file's header is its first non-blank line.  That is the line at offset 0 in nearly all
    files; if it is in all, nothing is joined.
    """
    data, late = lines.where(~is_blank(F.col("line")) & (F.col("byte_offset") > 0)), late_headers(lines)
    return data if late.isEmpty() else data.join(late, ["file_name", "byte_offset"], "left_anti")


def _with_fields(data: DataFrame) -> DataFrame:
    """``data`` with ``_f``, the fields of each line.

    They come out of a one-row ``inline_outer``, so each line is split once.  As a plain column the split is copied
    into every filter that reads a field, once for each time it does.
    """
    return data.select("*", F.inline_outer(F.array(F.struct(F.split(F.col("line"), ",", -1).alias("_f")))))


def _text(i: int) -> F.Column:
    return F.coalesce(F.get(F.col("_f"), i), F.lit(""))


def _flight_month() -> F.Column:
    year, month = parse_int(_text(YEAR)), parse_int(_text(MONTH))
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def _typed() -> list[F.Column]:
    return [
        F.col("file_name"),
        F.col("byte_offset"),
        _text(CARRIER).alias("carrier"),
        _text(ORIGIN).alias("origin"),
        _text(DEST).alias("dest"),
        parse_int(_text(ARR_DELAY)).alias("arr_delay"),
        parse_int(_text(TAXI_IN)).alias("taxi_in"),
        parse_int(_text(TAXI_OUT)).alias("taxi_out"),
        parse_int(_text(CANCELLED)).alias("cancelled"),
        _text(CANCEL_CODE).alias("cancel_code"),
        _flight_month().alias("flight_month"),
    ]


def _reason() -> F.Column:
    return (F.when(F.size("_f") < FIELD_COUNT, F.lit("short"))
            .when(parse_int(_text(CANCELLED)).isNull(), F.lit("bad_flag")))


def parse_flights(lines: DataFrame) -> DataFrame:
    """Typed flight table, one row per data line (repeated lines and re-sent files stay)."""
    return _with_fields(flight_data_lines(lines)).select(*_typed())


def check_flights(lines: DataFrame) -> DataFrame:
    """The typed flight table with ``reason`` and ``line`` filled for rejected lines, null for all others.

    One pass gives both the table and its rejects.
    """
    data = _with_fields(flight_data_lines(lines)).withColumn("reason", _reason())
    return data.select(*_typed(), "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def rejects_of(checked: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, reason, line)`` of the rejected rows of a checked flight table."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "byte_offset", "reason", "line")


def flight_row_rejects(lines: DataFrame) -> DataFrame:
    """Data lines a strict positional reader cannot process, with the reason.

    'short': fewer than 29 comma-separated fields; else 'bad_flag': the
    cancelled field is not an integer.  Other oddities are not rejects.
    """
    return rejects_of(_with_fields(flight_data_lines(lines)).withColumn("reason", _reason()))


def _first_copies(lines: DataFrame) -> DataFrame:
    """``_f`` (fields), ``file_name``, ``byte_offset`` and ``copies`` of every distinct accepted line.  Copies combine in each task before the shuffle."""
    place = F.struct("landed_at", "file_name", "byte_offset")
    once = (flight_data_lines(lines).groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("line", "first.file_name", "first.byte_offset", "copies"))
    return _with_fields(once).where(_reason().isNull())


def distinct_flights(lines: DataFrame) -> DataFrame:
    """The typed flight table with each flight once, and its number of ``copies``.

    Feeds repeat lines and send whole files again; lines of the same text report the same
    flight.  The copy that landed first stays (ties: smallest file name, then offset).
    Rejected lines are left out.
    """
    return _first_copies(lines).select(*_typed(), "copies")


def scheduled_flights(lines: DataFrame) -> DataFrame:
    """Each flight once with its planned times, in minutes since 1970 by the airports' own clocks.

    ``(file_name, byte_offset, carrier, origin, dest, cancelled, arr_delay, dep_delay, duration, day, hour, departs, arrives)``.  ``day`` is null without a
    real date, ``departs`` also without a clock time; ``arrives``, ``duration`` (planned minutes) later, also without a duration.
    ``hour`` is the planned hour of departure, null without a clock time.
    """
    day = F.format_string("%04d-%02d-%02d", *[parse_int(_text(i)) for i in (YEAR, MONTH, DAY)]).try_cast("date")
    numbers = {"clock": PLANNED["departure"], "duration": PLANNED["duration"], "cancelled": CANCELLED, "arr_delay": ARR_DELAY, "dep_delay": DEP_DELAY}
    # Parsed once for each line, as later steps filter by what is made of these.
    parsed = F.inline_outer(F.array(F.struct(day.alias("day"), *[parse_int(_text(i)).alias(name) for name, i in numbers.items()])))
    flights = _first_copies(lines).select("file_name", "byte_offset", _text(CARRIER).alias("carrier"), _text(ORIGIN).alias("origin"), _text(DEST).alias("dest"), parsed)
    clock = F.col("clock")
    minute = F.when(clock.between(0, 2359) & (clock % 100 < 60), F.floor(clock / 100) * 60 + clock % 100)
    timed = flights.withColumn("departs", F.unix_date("day").cast("long") * 1440 + minute).withColumn("hour", F.floor(minute / 60).cast("int"))
    return timed.select("file_name", "byte_offset", "carrier", "origin", "dest", "cancelled", "arr_delay", "dep_delay", "duration", "day", "hour", "departs",
                        (F.col("departs") + F.col("duration")).alias("arrives"))


def parse_arrivals(lines: DataFrame) -> DataFrame:
    """``(line, landed_at, airport, day, arr_delay)`` of accepted lines, also from a stream.

    Headers need no search here: one that is not a file's first line has no flag in its place, so it is not accepted.
    """
    day = F.format_string("%04d-%02d-%02d", *[parse_int(_text(i)) for i in (YEAR, MONTH, DAY)]).try_cast("date")
    return (_with_fields(lines.where("byte_offset > 0")).where(_reason().isNull())
            .select("line", "landed_at", _text(DEST).alias("airport"), day.alias("day"), parse_int(_text(ARR_DELAY)).alias("arr_delay")))


def parse_plans(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, day, arr_delay)`` and what is known before departure.

    ``month``, ``weekday``, ``departure`` (scheduled hour), ``carrier``, ``duration`` (planned half hours), ``origin`` and ``dest`` are text.
    Rejected lines and flights without an arrival delay are left out.
    """
    data = _with_fields(flight_data_lines(lines)).where(_reason().isNull())
    planned = {name: _text(i) for name, i in PLANNED.items()}
    planned["departure"] = F.floor(parse_int(planned["departure"]) / 100).cast("string")
    planned["duration"] = F.floor(parse_int(planned["duration"]) / 30).cast("string")
    rows = data.select("file_name", "byte_offset", parse_int(_text(DAY)).alias("day"), parse_int(_text(ARR_DELAY)).alias("arr_delay"),
                       *[F.coalesce(value, F.lit("")).alias(name) for name, value in planned.items()])
    return rows.where(F.col("arr_delay").isNotNull())


def parse_delay_causes(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, carrier, d_carrier, d_weather, d_nas, d_security, d_late_aircraft)``.

    One row per data line; each cause is INT minutes by the same strict rule
    as the other integer fields, null when missing ('NA') or unreadable.
    """
    data = _with_fields(flight_data_lines(lines))
    return data.select("file_name", "byte_offset", _text(CARRIER).alias("carrier"),
                       *[parse_int(_text(i)).alias(name) for name, i in DELAY_CAUSES.items()])


def read_flights(spark, *paths: str, raw_text: bool = False) -> DataFrame:
    """The typed flight table of one or more inputs read as one.

    Inputs are landed line tables, or with ``raw_text`` the CSV files
    themselves (each file's lines numbered by byte offset).
    """
    from linecraft.sources.landed import read_landed_lines, read_text_files
    lines = read_text_files(spark, *paths) if raw_text else read_landed_lines(spark, *paths)
    return parse_flights(lines)


def file_landing_lag(lines: DataFrame) -> DataFrame:
    """Per landed flight file: the month it covers, when it landed, and how late.

    ``(file_name, covered_month, landed_at, lag_days, data_lines, earlier_rows)``.
    The covered month comes from the path ``ontime/YYYY/MM/...`` (null when the
    path does not say); ``lag_days`` counts days from that month's last day to
    the landing date; ``earlier_rows`` are data lines dated before it.  One
    two-phase aggregation by file.
    """
    year, month = parse_int(path_segment("file_name", 1)), parse_int(path_segment("file_name", 2))
    covered = F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    data = _with_fields(flight_data_lines(lines))
    per_line = data.select("file_name", "landed_at", covered.alias("covered_month"),
                           _flight_month().alias("flight_month"))
    per_file = (per_line.groupBy("file_name", "covered_month")
                .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("data_lines"),
                     F.count(F.when(F.col("flight_month") < F.col("covered_month"), 1)).alias("earlier_rows")))
    lag = F.datediff(F.to_date("landed_at"), F.last_day("covered_month"))
    return per_file.select("file_name", "covered_month", "landed_at", lag.alias("lag_days"),
                           "data_lines", "earlier_rows")
