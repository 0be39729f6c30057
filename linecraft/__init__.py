"""linecraft: batch and streaming analytics over landed text files, on Spark.

The library answers three families of questions over line-oriented input:

* flight on-time extracts: on-time rate per carrier, taxi time per airport,
  cancellations per reason code, and the ranked reports built from them;
* text corpora: word counts, raw and cleaned bigram statistics, same-line
  word co-occurrence (pairs and stripes);
* card deck scans: the ranks missing from each suit.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and runs aggregations in two phases.  ``linecraft.plans`` holds
the whole jobs, which read tables from a folder; ``linecraft.streaming`` and
``linecraft.plans.incremental`` keep results current as files land.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
