"""Secrets in texts, told apart from copied examples by how many owners and repositories hold them.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  Strings
that only look random are candidates too.  The corpus decides about those: a hash of each
candidate's value is counted over the whole corpus, by distinct owners and by distinct repositories.  A value that many
owners or many repositories hold is an example that people copy; one that few hold looks live and is reported as well.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import per_text, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A long run of base64 letters; one with upper and lower case and digits may be a credential.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
KINDS = ("assign", "access", "hex", "opaque")
CANDIDATES = "candidates array<struct<first:int,kind:int,last:int,value:string>>"


def candidates(text: str) -> tuple[list[dict]]:
    """Every match as (first, kind, last, value hash), by start and kind; positions count code points, ``last`` excluded.

    An assigned value needs eight characters; a shorter match is dropped, yet its characters stay used up.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found.sort()
    starts, ends = [first for first, *_ in found], list(accumulate((last for _, _, last, _ in found), max))
    for m in OPAQUE.finditer(text):
        before = bisect_left(starts, m.end())
        free = before == 0 or ends[before - 1] <= m.start()
        if free and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return ([{"first": a, "kind": kind, "last": b, "value": hashlib.sha256(value.encode()).hexdigest()[:32]} for a, kind, b, value in sorted(found)],)


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 1, repository: str = "doc_id", max_repositories: int = 5) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array ordered by position.

    Each secret has ``first``, ``last``, ``kind`` (an index into ``KINDS``), ``value`` (a hash), ``n_uses``, ``n_owners``, ``n_repositories`` and
    ``live``: at most ``max_owners`` and at most ``max_repositories`` hold it.  Pattern matches always stay; random-looking strings stay only if live.
    Without a column of repositories each document stands for one; a live key may then lie in a few files of its project.
    A null owner counts as one owner, a text without a repository as its own, a null text as empty; repeated rows and rows without a doc_id
    get the secrets of their own text.  Values are counted in steps, first per repository, then per owner, so no task meets all uses of a value.
    """
    scan = per_text(CANDIDATES, lambda: candidates)
    found = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
                               F.coalesce(F.col(f"`{repository}`").cast("string"), F.concat(F.lit("text "), F.xxhash64("text"))).alias("repository"),
                               scan("text")["candidates"].alias("candidates")))
    each = found.select("doc_id", "text_key", "owner", "repository", F.explode("candidates").alias("c")).select("doc_id", "text_key", "owner", "repository", "c.*")
    # A repository that several owners share counts with one of them only.
    per_repository = each.groupBy("value", "repository").agg(F.count("*").alias("n"), F.collect_set("owner").alias("owners"))
    per_owner = (per_repository.select("value", F.posexplode("owners").alias("nth", "owner"), "n")
                 .groupBy("value", "owner").agg(F.sum(F.when(F.col("nth") == 0, F.col("n"))).alias("n"), F.count_if(F.col("nth") == 0).alias("n_repositories")))
    held = per_owner.groupBy("value").agg(F.sum("n").alias("n_uses"), F.count("*").alias("n_owners"), F.sum("n_repositories").alias("n_repositories"))
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    judged = (each.join(held, "value").withColumn("live", live).where("kind < 3 or live")
              .groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
              .agg(F.sort_array(F.collect_set(F.struct("first", "kind", "last", "value", "n_uses", "n_owners", "n_repositories", "live"))).alias("secrets")))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    return found.join(judged, same, "left").select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s["kind"]], s["first"], s["last"])), ",")
