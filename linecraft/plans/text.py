"""Corpus jobs: word counts, raw bigrams and cleaned bigrams.

Each job reads the landed ``corpus_lines`` table from a folder.  The ``*_SQL``
constants state the same results in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import next_word, phrases, spelling
from linecraft.operators import text as ops
from linecraft.sinks import require_new, write_key_values, write_table
from linecraft.sources import read_landed_lines, read_lines_table, read_text_files


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines_table(spark, tables, "corpus_lines")


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tokenize(_lines(spark, tables))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    return ops.word_count(_lines(spark, tables))


def word_count_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return ops.word_count_by_source(_lines(spark, tables))


def bigram_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.bigram_counts(_lines(spark, tables))


def bigram_relative_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return ops.bigram_relative_frequency(_lines(spark, tables))


def most_likely_next_word(spark: SparkSession, tables: str) -> DataFrame:
    return ops.most_likely_next_word(_lines(spark, tables))


def clean_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return ops.clean_tokens(_lines(spark, tables))


def clean_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return ops.clean_word_count(_lines(spark, tables))


def clean_bigram_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.clean_bigram_counts(_lines(spark, tables))


def supported_bigram_percent(spark: SparkSession, tables: str) -> DataFrame:
    return ops.supported_bigram_percent(_lines(spark, tables))


def top_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_bigrams(_lines(spark, tables))


def distinct_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ops.distinct_words_estimate(_lines(spark, tables))


def frequent_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ops.frequent_words(_lines(spark, tables))


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words that most set each corpus file apart from the others."""
    return ops.file_keywords(_lines(spark, tables))


# Whole jobs with outputs ------------------------------------------------------

def run_word_count_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """``word<TAB>count`` text sorted by word, over several line tables as one."""
    write_key_values(ops.word_count(read_landed_lines(spark, *inputs)), out, "word", "n")


def run_bigram_frequency_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """Raw bigram relative frequencies as tab-separated text, sorted by pair."""
    rf = ops.bigram_relative_frequency(read_landed_lines(spark, *inputs))
    (rf.orderBy("word", "neighbor")
     .select(F.concat_ws("\t", "word", "neighbor", F.col("n").cast("string"), F.col("total").cast("string"),
                         F.col("rf").cast("string")).alias("value"))
     .write.mode("errorifexists").text(out))


def run_top_bigrams_job(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """``label<TAB>pct`` lines in rank order."""
    top = ops.top_bigrams(read_landed_lines(spark, *inputs))
    write_key_values(top, out, "label", "pct", order=["rank"])


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Every phrase of two or more cleaned words that the corpus holds 20 times, however long."""
    return phrases.frequent_phrases(_lines(spark, tables), least=20)


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Words that are one slip away from a word ten times as frequent, case aside."""
    words = ops.clean_word_count(_lines(spark, tables))
    return spelling.spelling_variants(words.groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n")))


def next_word_model(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each word is after the two before it, for all triples of the corpus."""
    return next_word.seen_triples(next_word.learn_next_words(_lines(spark, tables)))


def land_text_files(spark: SparkSession, inputs: Sequence[str], out: str) -> None:
    """Text files, or folders of them, as one line table in ``out``: the input of all other jobs."""
    require_new(spark, out)
    write_table(read_text_files(spark, *inputs), out)


# DuckDB statements of the same results -----------------------------------------

TOKENS_SQL = r"""
WITH tl AS (
  SELECT file_name, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines
), tok AS (
  SELECT file_name, byte_offset, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS token FROM tl
), pairs AS (
  SELECT t[i] AS word, t[i + 1] AS neighbor
  FROM (SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM tl)
), bc AS (
  SELECT word, neighbor, count(*) AS n FROM pairs GROUP BY word, neighbor
), bt AS (
  SELECT word, sum(n)::BIGINT AS total FROM bc GROUP BY word
)
"""

CLEAN_SQL = r"""
WITH cl AS (
  SELECT file_name, byte_offset,
         list_transform(regexp_extract_all(line, '[^ \t\n\r\f]+'),
           lambda x: regexp_extract(x, '(?s)[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}].*[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]', 0)) AS t
  FROM corpus_lines
), ctok AS (
  SELECT file_name, byte_offset, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS token FROM cl
), cpairs AS (
  SELECT t[i] AS word, t[i + 1] AS neighbor
  FROM (SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM cl)
  WHERE t[i] <> '' AND t[i + 1] <> ''
), cbc AS (
  SELECT word, neighbor, count(*) AS n FROM cpairs GROUP BY word, neighbor
), sp AS (
  SELECT word, neighbor, n, total, CAST(n AS DOUBLE) * 100 / total AS pct
  FROM cbc JOIN (SELECT word, sum(n)::BIGINT AS total FROM cbc GROUP BY word) USING (word)
  WHERE total >= 150
)
"""

TOKENIZE_SQL = TOKENS_SQL + "SELECT file_name, byte_offset, CAST(pos AS INTEGER) AS pos, token FROM tok"

WORD_COUNT_SQL = TOKENS_SQL + "SELECT token AS word, count(*) AS n FROM tok GROUP BY token"

WORD_COUNT_BY_SOURCE_SQL = TOKENS_SQL + """
SELECT string_split(file_name, '/')[2] AS source, token AS word, count(*) AS n FROM tok GROUP BY 1, 2"""

BIGRAM_COUNTS_SQL = TOKENS_SQL + "SELECT word, neighbor, n FROM bc"

BIGRAM_RELATIVE_FREQUENCY_SQL = TOKENS_SQL + """
SELECT word, neighbor, n, total, CAST(n AS DOUBLE) / total AS rf FROM bc JOIN bt USING (word)"""

MOST_LIKELY_NEXT_WORD_SQL = TOKENS_SQL + """
SELECT word, neighbor, n, total, CAST(n AS DOUBLE) / total AS rf FROM (
  SELECT word, neighbor, n, row_number() OVER (PARTITION BY word ORDER BY n DESC, neighbor) AS r
  FROM bc) JOIN bt USING (word) WHERE r = 1"""

CLEAN_TOKENS_SQL = CLEAN_SQL + """
SELECT file_name, byte_offset, CAST(pos AS INTEGER) AS pos, token FROM ctok WHERE token <> ''"""

CLEAN_WORD_COUNT_SQL = CLEAN_SQL + "SELECT token AS word, count(*) AS n FROM ctok WHERE token <> '' GROUP BY token"

CLEAN_BIGRAM_COUNTS_SQL = CLEAN_SQL + "SELECT word, neighbor, n FROM cbc"

SUPPORTED_BIGRAM_PERCENT_SQL = CLEAN_SQL + "SELECT word, neighbor, n, total, pct FROM sp"

TOP_BIGRAMS_SQL = CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pct DESC, label DESC) AS INTEGER) AS rank, label, pct FROM (
  SELECT word || ' ' || neighbor || '(' || n || '/' || total || ')' AS label, pct FROM sp
  ORDER BY pct DESC, label DESC LIMIT 100)"""

FREQUENT_WORDS_APPROX_SQL = TOKENS_SQL + """
SELECT token AS word, count(*) AS n_est FROM tok GROUP BY token
HAVING count(*) >= 0.001 * (SELECT count(*) FROM tok)"""

FILE_KEYWORDS_SQL = CLEAN_SQL + """
, fw AS (SELECT file_name, token AS word, count(*) AS n FROM ctok WHERE token <> '' GROUP BY ALL
), df AS (SELECT word, count(*) AS files FROM fw GROUP BY word
), s AS (
  SELECT file_name, word, n, files, round(n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / CAST(files AS DOUBLE)), 6) AS score
  FROM fw JOIN df USING (word)
), r AS (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, files, score
  FROM s WHERE score > 0
)
SELECT * FROM r WHERE rank <= 10"""

NEXT_WORD_MODEL_SQL = TOKENS_SQL + """, triples AS (
  SELECT t[i] AS first, t[i + 1] AS second, t[i + 2] AS next, count(*) AS n
  FROM (SELECT t, unnest(generate_series(1, len(t) - 2)) AS i FROM tl) GROUP BY ALL
), contexts AS (
  SELECT first, second, sum(n) AS total, count(*) AS followers FROM triples GROUP BY ALL
), seen AS (
  SELECT second, next, count(*) AS x FROM triples GROUP BY ALL
), smooth AS (
  SELECT second, next, (x - 0.75::DOUBLE) / sum(x) OVER s + 0.75::DOUBLE * count(*) OVER s / sum(x) OVER s
         * (count(*) OVER (PARTITION BY next) / count(*) OVER ()) AS q
  FROM seen WINDOW s AS (PARTITION BY second)
)
SELECT first, second, next, n, (n - 0.75::DOUBLE) / total + 0.75::DOUBLE * followers / total * q AS p
FROM triples JOIN contexts USING (first, second) JOIN smooth USING (second, next)"""
