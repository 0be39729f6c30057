"""Flight jobs: on-time rates, taxi times and cancellation reasons.

Each job reads the landed ``flight_lines`` table from a folder, parses it with
``parse_flights`` and applies one operator.  The ``*_SQL`` constants state the
same results in DuckDB SQL over the same tables; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import flights as ops
from linecraft.operators import forecast, network
from linecraft.operators.ranking import double_text, report_lines
from linecraft.sinks import require_new, write_key_values, write_report, write_table
from linecraft.sources import flight_row_rejects as _rejects
from linecraft.session import stored
from linecraft.sources import check_flights, distinct_flights, parse_delay_causes, parse_flights, parse_plans, read_landed_lines, read_lines_table, rejects_of
from linecraft.sources import file_landing_lag as _landing_lag

CARRIER_HEADINGS = ("The highest probability for being on schedule:",
                    "The lowest probability for being on schedule:")
AIRPORT_HEADINGS = ("The longest average taxi time per flight:",
                    "The shortest average taxi time per flight:")
CANCEL_HEADING = "The most common reason for flight cancellations:"


def _flights(spark: SparkSession, tables: str) -> DataFrame:
    return parse_flights(read_lines_table(spark, tables, "flight_lines"))


def flight_files_load(spark: SparkSession, tables: str) -> DataFrame:
    """Typed flight table: one row per data line, odd values kept literal."""
    return _flights(spark, tables)


def flight_row_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines that are short or carry a non-integer cancelled flag."""
    return _rejects(read_lines_table(spark, tables, "flight_lines"))


def on_time_flags(spark: SparkSession, tables: str) -> DataFrame:
    return ops.on_time_flags(_flights(spark, tables))


def carrier_on_time_rate(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_on_time_rate(_flights(spark, tables))


def carrier_month_on_time_rate(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_month_on_time_rate(_flights(spark, tables))


def carrier_on_time_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.carrier_on_time_extremes(ops.carrier_on_time_rate(_flights(spark, tables)))


def taxi_movements(spark: SparkSession, tables: str) -> DataFrame:
    return ops.taxi_movements(_flights(spark, tables))


def airport_taxi_mean(spark: SparkSession, tables: str) -> DataFrame:
    return ops.airport_taxi_mean(_flights(spark, tables))


def airport_direction_taxi_mean(spark: SparkSession, tables: str) -> DataFrame:
    return ops.airport_direction_taxi_mean(_flights(spark, tables))


def airport_taxi_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ops.airport_taxi_percentiles(_flights(spark, tables))


def airport_taxi_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.airport_taxi_extremes(ops.airport_taxi_mean(_flights(spark, tables)))


def cancelled_flights(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cancelled_flights(_flights(spark, tables))


def cancel_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cancel_reason_counts(_flights(spark, tables))


def cancel_reason_counts_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cancel_reason_counts_by_carrier(_flights(spark, tables))


def top_cancel_reason(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_cancel_reason(ops.cancel_reason_counts(_flights(spark, tables)))


def route_on_time_rate(spark: SparkSession, tables: str) -> DataFrame:
    """On-time rate per origin-destination route."""
    return ops.route_on_time_rate(_flights(spark, tables))


def carrier_delay_cause_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Minutes of delay per carrier split by reported cause."""
    return ops.carrier_delay_cause_minutes(parse_delay_causes(read_lines_table(spark, tables, "flight_lines")))


def flight_file_landing_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How late each flight file landed after the month it covers."""
    return _landing_lag(read_lines_table(spark, tables, "flight_lines"))


def flight_table_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Each flight once, although feeds repeat lines and send files again."""
    return distinct_flights(read_lines_table(spark, tables, "flight_lines"))


def airport_importance(spark: SparkSession, tables: str) -> DataFrame:
    """How central each airport is in the network of flights that took place."""
    checked = check_flights(read_lines_table(spark, tables, "flight_lines"))
    return network.airport_importance(checked.where(F.col("reason").isNull() & (F.col("cancelled") != 1)))


def late_arrival_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each flight of a month's last days is on time, learned from the days before."""
    return forecast.late_arrival_forecast(parse_plans(read_lines_table(spark, tables, "flight_lines")))


# Reports ---------------------------------------------------------------------

def carrier_report(rates: DataFrame, k: int = 3) -> DataFrame:
    """The ranked carrier report: best k, then worst k, rates as decimal text."""
    ext = double_text(ops.carrier_on_time_extremes(rates, k), "on_time_rate")
    return report_lines(ext, [("highest", CARRIER_HEADINGS[0]), ("lowest", CARRIER_HEADINGS[1])],
                        "carrier", "value_text")


def airport_report(means: DataFrame, k: int = 3) -> DataFrame:
    """The ranked taxi report: longest k, then shortest k means."""
    ext = double_text(ops.airport_taxi_extremes(means, k), "mean_taxi")
    return report_lines(ext, [("longest", AIRPORT_HEADINGS[0]), ("shortest", AIRPORT_HEADINGS[1])],
                        "airport", "value_text")


def cancel_report(counts: DataFrame) -> DataFrame:
    """The cancellation report: heading, then the most common code and its count."""
    top = (ops.top_cancel_reason(counts)
           .select(F.lit("top").alias("side"), F.lit(1).alias("rank"), "cancel_code",
                   F.col("n").cast("string").alias("value_text")))
    return report_lines(top, [("top", CANCEL_HEADING)], "cancel_code", "value_text")


def carrier_on_time_report(spark: SparkSession, tables: str) -> DataFrame:
    return carrier_report(ops.carrier_on_time_rate(_flights(spark, tables)))


def airport_taxi_report(spark: SparkSession, tables: str) -> DataFrame:
    return airport_report(ops.airport_taxi_mean(_flights(spark, tables)))


def cancel_reason_report(spark: SparkSession, tables: str) -> DataFrame:
    return cancel_report(ops.cancel_reason_counts(_flights(spark, tables)))


def flight_reports(flights: DataFrame) -> dict[str, DataFrame]:
    """The carrier, taxi and cancellation reports of one typed flight table."""
    return {"carrier": carrier_report(ops.carrier_on_time_rate(flights)),
            "taxi": airport_report(ops.airport_taxi_mean(flights)),
            "cancel": cancel_report(ops.cancel_reason_counts(flights))}


def flight_reports_from_table(spark: SparkSession, tables: str) -> DataFrame:
    """``(report, line_no, line)``: the text is parsed and stored once, then answers all three reports."""
    reports = flight_reports(stored(_flights(spark, tables), "flights"))
    carrier, taxi, cancel = [report.select(F.lit(name).alias("report"), "line_no", "line") for name, report in reports.items()]
    return carrier.unionByName(taxi).unionByName(cancel)


# Whole jobs with outputs ------------------------------------------------------

def load_flight_files(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """Parse landed flight line tables into ``out/flights`` and quarantine ``out/rejects``.

    The lines are parsed once: rejected rows carry their reason and text in the flight
    table, and the quarantine is read from there.
    """
    require_new(spark, out)
    write_table(check_flights(read_landed_lines(spark, *inputs)), f"{out}/flights")
    write_table(rejects_of(spark.read.parquet(f"{out}/flights")), f"{out}/rejects")


def write_distinct_flights(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """The clean flight table that holds each flight once."""
    require_new(spark, out)
    write_table(distinct_flights(read_landed_lines(spark, *inputs)), out)


def run_flight_reports_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """All three reports as text files ``out/carrier``, ``out/taxi`` and ``out/cancel``, from typed tables or lines."""
    require_new(spark, out)
    flights, lines = read_flight_inputs(spark, inputs)
    for name, report in flight_reports(flights if lines is None else stored(flights, "flights")).items():
        write_report(report, f"{out}/{name}")


def read_flight_inputs(spark: SparkSession, inputs: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """Typed flights, and the lines they were parsed from.

    ``inputs`` are line tables, or typed tables that ``load_flight_files`` wrote; those
    have no lines any more, and a job reads just the columns that it needs.
    """
    if "carrier" in spark.read.parquet(inputs[0]).columns:
        return spark.read.parquet(*inputs), None
    lines = read_landed_lines(spark, *inputs)
    return parse_flights(lines), lines


def read_scores(spark: SparkSession, path: str, key: str, value: str, kind: str) -> DataFrame:
    """``key<TAB>value`` lines as written; an empty key stays an empty string."""
    parts = F.split("value", "\t", -1)
    return spark.read.text(path).select(F.get(parts, 0).alias(key), F.get(parts, 1).cast(kind).alias(value))


def run_carrier_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """Rates per carrier to ``out/rates`` and the ranked report to ``out/report``."""
    require_new(spark, out)
    write_key_values(ops.carrier_on_time_rate(read_flight_inputs(spark, inputs)[0]), f"{out}/rates", "carrier", "on_time_rate")
    write_report(carrier_report(read_scores(spark, f"{out}/rates", "carrier", "on_time_rate", "double")), f"{out}/report")


def run_taxi_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """Means per airport to ``out/means`` and the ranked report to ``out/report``."""
    require_new(spark, out)
    write_key_values(ops.airport_taxi_mean(read_flight_inputs(spark, inputs)[0]), f"{out}/means", "airport", "mean_taxi")
    write_report(airport_report(read_scores(spark, f"{out}/means", "airport", "mean_taxi", "double")), f"{out}/report")


def run_cancel_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """Counts per code to ``out/counts``, the report to ``out/report`` and, from line tables, rejected lines to ``out/rejects``."""
    require_new(spark, out)
    flights, lines = read_flight_inputs(spark, inputs)
    write_key_values(ops.cancel_reason_counts(flights), f"{out}/counts", "cancel_code", "n")
    if lines is not None:
        write_table(_rejects(lines), f"{out}/rejects")
    write_report(cancel_report(read_scores(spark, f"{out}/counts", "cancel_code", "n", "long")), f"{out}/report")


# DuckDB statements of the same results -----------------------------------------

PARSED_FLIGHTS_SQL = r"""
WITH nb AS (
  SELECT file_name, byte_offset, line, landed_at FROM flight_lines
  WHERE NOT regexp_full_match(line, '[ \t]*')
), hdr AS (
  SELECT file_name, min(byte_offset) AS h FROM nb GROUP BY file_name
), d AS (
  SELECT nb.file_name, nb.byte_offset, nb.line, nb.landed_at, string_split(nb.line, ',') AS f
  FROM nb JOIN hdr ON nb.file_name = hdr.file_name WHERE nb.byte_offset > hdr.h
), t AS (
  SELECT file_name, byte_offset, line, landed_at, len(f) AS nf,
    coalesce(f[1], '') AS s_yr, coalesce(f[2], '') AS s_mo,
    coalesce(f[9], '') AS carrier, coalesce(f[15], '') AS s_arr,
    coalesce(f[17], '') AS origin, coalesce(f[18], '') AS dest,
    coalesce(f[20], '') AS s_tin, coalesce(f[21], '') AS s_tout,
    coalesce(f[22], '') AS s_can, coalesce(f[23], '') AS cancel_code,
    coalesce(f[25], '') AS s_dc, coalesce(f[26], '') AS s_dw, coalesce(f[27], '') AS s_dn,
    coalesce(f[28], '') AS s_ds, coalesce(f[29], '') AS s_dl
  FROM d
), flights AS (
  SELECT file_name, byte_offset, line, landed_at, nf, carrier, origin, dest,
    CASE WHEN regexp_full_match(s_arr, '[+-]?[0-9]+') THEN TRY_CAST(s_arr AS INTEGER) END AS arr_delay,
    CASE WHEN regexp_full_match(s_tin, '[+-]?[0-9]+') THEN TRY_CAST(s_tin AS INTEGER) END AS taxi_in,
    CASE WHEN regexp_full_match(s_tout, '[+-]?[0-9]+') THEN TRY_CAST(s_tout AS INTEGER) END AS taxi_out,
    CASE WHEN regexp_full_match(s_can, '[+-]?[0-9]+') THEN TRY_CAST(s_can AS INTEGER) END AS cancelled,
    cancel_code,
    CASE WHEN regexp_full_match(s_dc, '[+-]?[0-9]+') THEN TRY_CAST(s_dc AS INTEGER) END AS d_carrier,
    CASE WHEN regexp_full_match(s_dw, '[+-]?[0-9]+') THEN TRY_CAST(s_dw AS INTEGER) END AS d_weather,
    CASE WHEN regexp_full_match(s_dn, '[+-]?[0-9]+') THEN TRY_CAST(s_dn AS INTEGER) END AS d_nas,
    CASE WHEN regexp_full_match(s_ds, '[+-]?[0-9]+') THEN TRY_CAST(s_ds AS INTEGER) END AS d_security,
    CASE WHEN regexp_full_match(s_dl, '[+-]?[0-9]+') THEN TRY_CAST(s_dl AS INTEGER) END AS d_late_aircraft,
    CASE WHEN regexp_full_match(s_yr, '[+-]?[0-9]+') AND regexp_full_match(s_mo, '[+-]?[0-9]+')
          AND TRY_CAST(s_yr AS INTEGER) BETWEEN 1 AND 9999 AND TRY_CAST(s_mo AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(TRY_CAST(s_yr AS INTEGER), TRY_CAST(s_mo AS INTEGER), 1) END AS flight_month
  FROM t
), moves AS (
  SELECT file_name, byte_offset, 'in' AS direction, dest AS airport, taxi_in AS minutes
  FROM flights WHERE taxi_in IS NOT NULL AND taxi_in > 0
  UNION ALL
  SELECT file_name, byte_offset, 'out', origin, taxi_out
  FROM flights WHERE taxi_in IS NOT NULL AND taxi_out IS NOT NULL AND taxi_out > 0
), rates AS (
  SELECT carrier, avg(CASE WHEN arr_delay <= 5 THEN 1 ELSE 0 END) AS on_time_rate
  FROM flights WHERE arr_delay IS NOT NULL GROUP BY carrier
), means AS (
  SELECT airport, avg(minutes) AS mean_taxi FROM moves GROUP BY airport
), counts AS (
  SELECT cancel_code, count(*) AS n FROM flights WHERE cancelled = 1 GROUP BY cancel_code
)
"""

FLIGHT_FILES_LOAD_SQL = PARSED_FLIGHTS_SQL + """
SELECT file_name, byte_offset, carrier, origin, dest, arr_delay, taxi_in, taxi_out,
       cancelled, cancel_code, flight_month FROM flights"""

FLIGHT_ROW_REJECTS_SQL = PARSED_FLIGHTS_SQL + """
SELECT file_name, byte_offset,
       CASE WHEN nf < 29 THEN 'short' ELSE 'bad_flag' END AS reason, line
FROM flights WHERE nf < 29 OR cancelled IS NULL"""

FLIGHT_TABLE_DEDUPLICATED_SQL = PARSED_FLIGHTS_SQL + """
SELECT file_name, byte_offset, carrier, origin, dest, arr_delay, taxi_in, taxi_out, cancelled, cancel_code, flight_month, copies
FROM (SELECT *, count(*) OVER (PARTITION BY line) AS copies,
             row_number() OVER (PARTITION BY line ORDER BY landed_at, file_name, byte_offset) AS r
      FROM flights WHERE nf >= 29 AND cancelled IS NOT NULL)
WHERE r = 1"""

ON_TIME_FLAGS_SQL = PARSED_FLIGHTS_SQL + """
SELECT file_name, byte_offset, carrier, CASE WHEN arr_delay <= 5 THEN 1 ELSE 0 END AS on_time
FROM flights WHERE arr_delay IS NOT NULL"""

CARRIER_ON_TIME_RATE_SQL = PARSED_FLIGHTS_SQL + "SELECT carrier, on_time_rate FROM rates"

CARRIER_MONTH_ON_TIME_RATE_SQL = PARSED_FLIGHTS_SQL + """
SELECT carrier, flight_month, count(*) AS flights,
       avg(CASE WHEN arr_delay <= 5 THEN 1 ELSE 0 END) AS on_time_rate
FROM flights WHERE arr_delay IS NOT NULL AND flight_month IS NOT NULL
GROUP BY carrier, flight_month"""

CARRIER_ON_TIME_EXTREMES_SQL = PARSED_FLIGHTS_SQL + """
SELECT * FROM (
  SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY on_time_rate DESC, carrier) AS INTEGER) AS rank,
         carrier, on_time_rate FROM rates
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY on_time_rate ASC, carrier) AS INTEGER), carrier, on_time_rate
  FROM rates) WHERE rank <= 3"""

TAXI_MOVEMENTS_SQL = PARSED_FLIGHTS_SQL + "SELECT file_name, byte_offset, direction, airport, minutes FROM moves"

AIRPORT_TAXI_MEAN_SQL = PARSED_FLIGHTS_SQL + "SELECT airport, mean_taxi FROM means"

AIRPORT_DIRECTION_TAXI_MEAN_SQL = PARSED_FLIGHTS_SQL + """
SELECT airport, direction, count(*) AS movements, avg(minutes) AS mean_taxi
FROM moves GROUP BY airport, direction"""

AIRPORT_TAXI_EXTREMES_SQL = PARSED_FLIGHTS_SQL + """
SELECT * FROM (
  SELECT 'longest' AS side, CAST(row_number() OVER (ORDER BY mean_taxi DESC, airport) AS INTEGER) AS rank,
         airport, mean_taxi FROM means
  UNION ALL
  SELECT 'shortest', CAST(row_number() OVER (ORDER BY mean_taxi ASC, airport) AS INTEGER), airport, mean_taxi
  FROM means) WHERE rank <= 3"""

CANCELLED_FLIGHTS_SQL = PARSED_FLIGHTS_SQL + """
SELECT file_name, byte_offset, cancel_code FROM flights WHERE cancelled = 1"""

CANCEL_REASON_COUNTS_SQL = PARSED_FLIGHTS_SQL + "SELECT cancel_code, n FROM counts"

CANCEL_REASON_COUNTS_BY_CARRIER_SQL = PARSED_FLIGHTS_SQL + """
SELECT carrier, cancel_code, count(*) AS n FROM flights WHERE cancelled = 1 GROUP BY carrier, cancel_code"""

TOP_CANCEL_REASON_SQL = PARSED_FLIGHTS_SQL + """
SELECT cancel_code, n FROM counts ORDER BY n DESC, cancel_code LIMIT 1"""

ROUTE_ON_TIME_RATE_SQL = PARSED_FLIGHTS_SQL + """
SELECT origin, dest, count(*) AS flights, avg(CASE WHEN arr_delay <= 5 THEN 1 ELSE 0 END) AS on_time_rate
FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin, dest"""

CARRIER_DELAY_CAUSE_MINUTES_SQL = PARSED_FLIGHTS_SQL + """
SELECT carrier, count(*) AS flights, sum(d_carrier)::BIGINT AS d_carrier, sum(d_weather)::BIGINT AS d_weather,
       sum(d_nas)::BIGINT AS d_nas, sum(d_security)::BIGINT AS d_security,
       sum(d_late_aircraft)::BIGINT AS d_late_aircraft
FROM flights
WHERE coalesce(d_carrier, d_weather, d_nas, d_security, d_late_aircraft) IS NOT NULL
GROUP BY carrier"""

FLIGHT_FILE_LANDING_LAG_SQL = PARSED_FLIGHTS_SQL + """
SELECT file_name, covered_month, min(landed_at) AS landed_at,
       CAST(date_diff('day', last_day(covered_month), CAST(min(landed_at) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS data_lines, count(CASE WHEN flight_month < covered_month THEN 1 END) AS earlier_rows
FROM (SELECT *,
        CASE WHEN regexp_full_match(coalesce(string_split(file_name, '/')[2], ''), '[+-]?[0-9]+')
              AND regexp_full_match(coalesce(string_split(file_name, '/')[3], ''), '[+-]?[0-9]+')
              AND TRY_CAST(string_split(file_name, '/')[2] AS INTEGER) BETWEEN 1 AND 9999
              AND TRY_CAST(string_split(file_name, '/')[3] AS INTEGER) BETWEEN 1 AND 12
             THEN make_date(TRY_CAST(string_split(file_name, '/')[2] AS INTEGER),
                            TRY_CAST(string_split(file_name, '/')[3] AS INTEGER), 1) END AS covered_month
      FROM flights)
GROUP BY file_name, covered_month"""
