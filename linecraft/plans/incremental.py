"""Tables kept current run after run as files land.

Each run takes the landed files no committed run has taken yet (optionally
only those landed before a cut-off), computes their contribution, and
commits it together with the list of files it took (see
``linecraft.sinks.commits``).  A run either commits everything or nothing,
so stopping a run at any point and running again never loses or doubles a
file.

* Word counts and stripes are upserted: each run writes only the keys its
  new files touch, with their new totals (old total joined to the new
  counts), and readers take each key's latest value.  Every
  ``COMPACT_EVERY`` runs a compacted base of all keys is written, so reads
  merge a bounded number of versions.
* The typed flight table is append-only: each run adds the rows of its new
  files, and the table is the union of the committed runs.

Finding new files reads only the names of landed files; text is then read only from
the Parquet files that hold new ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import cooccurrence as co
from linecraft.operators import text as tx
from linecraft.sinks import commits as log
from linecraft.sources import check_flights, landed_before, rejects_of, spread
from linecraft.streaming.folding import latest_values

FILES_SCHEMA = "file_name string"
WORD_COUNT_SCHEMA = "word string, n bigint"
STRIPE_ENTRY_SCHEMA = "word string, neighbor string, n bigint"
FLIGHT_SCHEMA = ("file_name string, byte_offset bigint, carrier string, origin string, dest string, "
                 "arr_delay int, taxi_in int, taxi_out int, cancelled int, cancel_code string, "
                 "flight_month date")
REJECT_SCHEMA = "file_name string, byte_offset bigint, reason string, line string"
COMPACT_EVERY = 10


def loaded_files(spark: SparkSession, state: str) -> DataFrame:
    """``(file_name)`` of every file a committed run has taken: the newest base's list and the runs after it."""
    base = log.latest_base(spark, state)
    paths = [log.run_path(state, base.run_id, "files")] if base else []
    paths += [log.run_path(state, c.run_id, "files") for c in log.commits(spark, state) if base is None or c.seq > base.seq]
    return spark.read.schema(FILES_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FILES_SCHEMA)


def new_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The lines of landed ``files`` (file_name, part), read from the Parquet files that hold them."""
    parts = [unquote(row["part"]) for row in files.select("part").distinct().collect()]
    return spread(spark.read.parquet(*parts)).join(files.select("file_name").distinct(), "file_name", "left_semi")


def _begin(spark: SparkSession, inputs: Sequence[str], state: str, cutoff: str | None):
    """New lines and the run's bookkeeping, or None if nothing landed."""
    landed = spark.read.parquet(*inputs).withColumn("part", F.col("_metadata.file_path"))
    if cutoff is not None:
        landed = landed.where(landed_before(landed, cutoff))
    run_id = log.new_run_id()
    files_path = log.run_path(state, run_id, "files")
    (landed.select("file_name", "part").distinct().join(loaded_files(spark, state), "file_name", "left_anti")
     .write.mode("errorifexists").parquet(files_path))
    files = spark.read.schema(FILES_SCHEMA + ", part string").parquet(files_path)
    if files.isEmpty():
        return None
    done = log.commits(spark, state)
    seq = done[-1].seq + 1 if done else 1
    return new_lines(spark, files), run_id, seq


def _finish(spark: SparkSession, state: str, run_id: str, seq: int, keys: Sequence[str] = (), schema: str = "") -> bool:
    """Publish the run; now and then also a base with all files taken and, for upserts, all latest values."""
    if not log.commit(spark, state, run_id, seq):
        raise RuntimeError(f"another run committed sequence {seq} first; run again")
    if seq % COMPACT_EVERY == 0:
        base_id = log.new_run_id()
        loaded_files(spark, state).write.mode("errorifexists").parquet(log.run_path(state, base_id, "files"))
        if keys:
            latest_values(spark, state, list(keys), spark.createDataFrame([], schema).schema).write.mode(
                "errorifexists").parquet(log.run_path(state, base_id, "base"))
        log.mark_base(spark, state, base_id, seq)
    return True


def _upsert(spark: SparkSession, state: str, run_id: str, seq: int, delta: DataFrame,
            keys: list[str], schema: str) -> bool:
    """Write the new totals of the keys in ``delta``, publish, and compact now and then."""
    current = latest_values(spark, state, keys, spark.createDataFrame([], schema).schema)
    changed = (delta.alias("d").join(current.alias("c"), keys, "left")
               .select(*keys, (F.coalesce(F.col("c.n"), F.lit(0)) + F.col("d.n")).alias("n")))
    changed.write.mode("errorifexists").parquet(log.run_path(state, run_id, "data"))
    return _finish(spark, state, run_id, seq, keys, schema)


def word_counts_table(spark: SparkSession, state: str) -> DataFrame:
    """The stored word counts ``(word, n)``."""
    return latest_values(spark, state, ["word"], spark.createDataFrame([], WORD_COUNT_SCHEMA).schema)


def update_word_counts(spark: SparkSession, inputs: Sequence[str], state: str,
                       cutoff: str | None = None) -> bool:
    """Fold the counts of newly landed files into the stored table; False if none landed."""
    begun = _begin(spark, inputs, state, cutoff)
    if begun is None:
        return False
    new, run_id, seq = begun
    return _upsert(spark, state, run_id, seq, tx.word_count(new), ["word"], WORD_COUNT_SCHEMA)


def stripe_entries_table(spark: SparkSession, state: str) -> DataFrame:
    """The stored co-occurrence counts in long form ``(word, neighbor, n)``."""
    stored = latest_values(spark, state, ["word", "neighbor"],
                           spark.createDataFrame([], STRIPE_ENTRY_SCHEMA).schema)
    # Tables of earlier releases hold both orders of a pair.
    return co.both_ways(stored.where("word < neighbor"))


def stripes_table(spark: SparkSession, state: str) -> DataFrame:
    """The stored stripes ``(word, stripe, total)``."""
    stripes = co.stripes_from_counts(stripe_entries_table(spark, state))
    return stripes.select("word", "stripe", co.stripe_total(F.col("stripe")).alias("total"))


def update_stripes(spark: SparkSession, inputs: Sequence[str], state: str,
                   cutoff: str | None = None) -> bool:
    """Merge the stripes of newly landed files into the stored stripes; False if none landed.

    Stripes are stored in long form, which is what the entry-wise merge needs, with one row
    for both orders of a pair; maps are built on reading.
    """
    begun = _begin(spark, inputs, state, cutoff)
    if begun is None:
        return False
    new, run_id, seq = begun
    return _upsert(spark, state, run_id, seq, co.pair_counts(new), ["word", "neighbor"],
                   STRIPE_ENTRY_SCHEMA)


def flight_table(spark: SparkSession, state: str) -> DataFrame:
    """The typed flight table: rows of every committed load."""
    return log.committed_union(spark, state, "data", FLIGHT_SCHEMA)


def flight_rejects_table(spark: SparkSession, state: str) -> DataFrame:
    """The quarantined flight lines of every committed load."""
    return rejects_of(log.committed_union(spark, state, "data", REJECT_SCHEMA))


def load_new_flight_files(spark: SparkSession, inputs: Sequence[str], state: str,
                          cutoff: str | None = None) -> bool:
    """Append the typed rows (and rejects) of newly landed flight files; False if none landed."""
    begun = _begin(spark, inputs, state, cutoff)
    if begun is None:
        return False
    new, run_id, seq = begun
    check_flights(new).write.mode("errorifexists").parquet(log.run_path(state, run_id, "data"))
    return _finish(spark, state, run_id, seq)
