"""Command line for the whole jobs: ``python -m linecraft <job> ...``.

Inputs are landed line tables (Parquet folders with file_name, byte_offset,
line, landed_at), which ``land-text`` makes from text files; several inputs are
read as one.  The flight reports also take the table that ``load-flights`` wrote.  Every job refuses to write
into an existing output folder.
"""

from __future__ import annotations

import argparse

from linecraft.plans import cards, cooccurrence, flights, incremental, scores, text
from linecraft.session import build_session
from linecraft.streaming import flights as flight_streams
from linecraft.streaming import text as text_streams
from linecraft.streaming.folding import landed_lines_stream

JOBS = {
    "land-text": (text.land_text_files, "text files or folders as one line table"),
    "score-reports": (scores.run_score_reports_job, "a ranked report for every stored result file"),
    "load-flights": (flights.load_flight_files, "typed flight table and quarantined lines"),
    "distinct-flights": (flights.write_distinct_flights, "clean flight table holding each flight once"),
    "flight-reports": (flights.run_flight_reports_job, "the carrier, taxi and cancellation reports at once"),
    "carrier-report": (flights.run_carrier_job, "on-time rate per carrier and the best/worst report"),
    "taxi-report": (flights.run_taxi_job, "mean taxi time per airport and the longest/shortest report"),
    "cancel-report": (flights.run_cancel_job, "cancellations per code and the most common one"),
    "word-count": (text.run_word_count_job, "word<TAB>count sorted by word"),
    "bigram-frequency": (text.run_bigram_frequency_job, "raw bigram relative frequencies"),
    "top-bigrams": (text.run_top_bigrams_job, "top 100 cleaned bigrams as label<TAB>pct"),
    "store-stripes": (cooccurrence.store_stripes, "co-occurrence stripes as a table"),
    "rank-stripes": (cooccurrence.run_stored_stripes_job, "top 100 same-line pairs of stored stripe tables"),
    "missing-cards": (cards.run_missing_cards_job, "missing ranks per suit and rejected tokens"),
}
UPDATE_JOBS = {
    "update-word-counts": (incremental.update_word_counts, "fold newly landed corpus files into stored word counts"),
    "update-stripes": (incremental.update_stripes, "fold newly landed corpus files into stored stripes"),
    "load-new-flights": (incremental.load_new_flight_files, "append newly landed flight files to the flight table"),
}
STREAM_JOBS = {
    "stream-carrier-rates": (flight_streams.carrier_on_time_rate_stream, "on-time rate per carrier"),
    "stream-carrier-month-rates": (flight_streams.carrier_month_on_time_stream, "on-time rate per carrier and month"),
    "stream-taxi-means": (flight_streams.airport_taxi_mean_stream, "mean taxi time per airport"),
    "stream-cancel-counts": (flight_streams.cancel_reason_counts_stream, "cancellations per code"),
    "stream-word-counts": (text_streams.word_count_stream, "word counts"),
    "stream-top-bigrams": (text_streams.top_bigrams_stream, "cleaned bigram counts for the top 100"),
}
PAIR_JOBS = {
    "top-pairs": (cooccurrence.run_pairs_job, "top 100 same-line pairs (pairs method)"),
    "top-stripes": (cooccurrence.run_stripes_job, "top 100 same-line pairs (stripes method)"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linecraft", description=__doc__)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, help_text) in JOBS.items():
        p = sub.add_parser(name, help=help_text)
        p.add_argument("inputs", nargs="+", help="input folders, then the output folder last")
    for name, (_, help_text) in UPDATE_JOBS.items():
        p = sub.add_parser(name, help=help_text)
        p.add_argument("inputs", nargs="+", help="input line tables, then the state folder last")
        p.add_argument("--landed-before", default=None, help="only files landed before this time")
    for name, (_, help_text) in STREAM_JOBS.items():
        p = sub.add_parser(name, help=f"stream: {help_text}")
        p.add_argument("landing", help="folder where line tables land")
        p.add_argument("state", help="folder of the published results")
        p.add_argument("checkpoint", help="stream checkpoint folder")
        p.add_argument("--every", default=None, help="keep running, triggering at this interval")
        p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    for name, (_, help_text) in PAIR_JOBS.items():
        p = sub.add_parser(name, help=help_text)
        p.add_argument("folder")
        p.add_argument("name")
        p.add_argument("out")
    args = parser.parse_args(argv)
    spark = build_session(f"linecraft-{args.job}", args.master)
    if args.job in JOBS:
        if len(args.inputs) < 2:
            parser.error("give at least one input folder and an output folder")
        JOBS[args.job][0](spark, args.inputs[:-1], args.inputs[-1])
    elif args.job in UPDATE_JOBS:
        if len(args.inputs) < 2:
            parser.error("give at least one input table and the state folder")
        UPDATE_JOBS[args.job][0](spark, args.inputs[:-1], args.inputs[-1], args.landed_before)
    elif args.job in STREAM_JOBS:
        stream = landed_lines_stream(spark, args.landing, args.max_files)
        trigger = {"available_now": args.every is None, "processing_time": args.every}
        STREAM_JOBS[args.job][0](stream, args.state, args.checkpoint, **trigger).awaitTermination()
    else:
        PAIR_JOBS[args.job][0](spark, args.folder, args.name, args.out)


if __name__ == "__main__":
    main()
