"""Toxic passages: maximal scoring segments over word log-odds, calibrated as extreme values.

Training counts in how many toxic and clean documents each word occurs and turns the
counts into log-odds under a Dirichlet prior.  Words that surely lean to toxic documents get a weight;
every other word costs a little.  A linear-time scan of a text then finds all maximal
scoring segments.  Under the clean documents' weight distribution the best segment of a
random text follows an extreme-value law, so segment scores of texts of any length
become comparable; a logistic curve maps them to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import per_text, whole_rows

WORD = re.compile(r"\w+")
STEM = 6
#: Toxic documents are longer on average, which lifts the log-odds of all words a little.
MARGIN = 1.0
#: Evidence beyond this is certain either way and must not flatten the calibration curve.
CERTAIN = 8.0
SCHEMA = "score double, predicted int, n_passages int, passages array<struct<start:int,end:int,evidence:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds words and, with a trailing ``*``, word beginnings of six letters."""

    weights: dict[str, float]
    neutral: float
    decay: float
    slope: float
    offset: float


def keys(words: list[str]) -> set[str]:
    found = set(words)
    found.update([word[:STEM] + "*" for word in found if len(word) > STEM])
    return found


def count_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each class that hold a key, added up per batch before the shuffle."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[int(toxic)].update(keys(WORD.findall((text or "").lower())))
        for toxic, counts in seen.items():
            yield pd.DataFrame({"key": list(counts), "toxic": toxic, "docs": list(counts.values())})


def segments(hits: list[tuple[int, float]], neutral: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, first word, end word), in one linear scan.

    ``hits`` are the weighted words by position; each word between them costs ``neutral``.
    A segment is kept if no wider one scores higher.  ``before`` links each open segment to
    the nearest one on its left that starts from a lower running total.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for at, weight in hits:
        total -= neutral * (at - last - 1)
        last, low = at, total
        total += weight
        if weight <= 0:
            continue
        first, before = at, len(found) - 1
        while True:
            while before >= 0 and found[before][0] >= low:
                before = found[before][4]
            if before < 0 or found[before][1] >= total:
                found.append((low, total, first, at + 1, before))
                break
            low, first, link = found[before][0], found[before][2], found[before][4]
            del found[before:]
            before = link
    return [(high - low, first, end) for low, high, first, end, _ in found]


def evidence(text: str, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """The text's evidence of toxicity, and its significant passages by code points.

    A segment of score s among n words is worth ``decay * s - ln(n + 1)``, the negative log of
    how many random segments of that score such a text holds.  Significant ones add up.
    """
    low = text.lower()
    words = WORD.findall(low)
    weights, hits = model.weights, []
    for at, word in enumerate(words):
        weight = weights.get(word)
        if weight is None and len(word) > STEM:
            weight = weights.get(word[:STEM] + "*")
        if weight is not None:
            hits.append((at, weight))
    if not hits:
        return -math.log(len(words) + 1), []
    cost = math.log(len(words) + 1)
    worth = [(model.decay * score - cost, first, end) for score, first, end in segments(hits, model.neutral)]
    kept = [item for item in worth if item[0] > 0]
    if not kept:
        return max([value for value, _, _ in worth], default=-cost), []
    spans = [match.span() for match in WORD.finditer(low)]
    return sum(value for value, _, _ in kept), [(spans[a][0], spans[b - 1][1], value) for value, a, b in kept]


def score_text(model: ToxicityModel, text: str) -> tuple:
    value, passages = evidence(text, model)
    score = 1 / (1 + math.exp(-(model.slope * max(-CERTAIN, min(CERTAIN, value)) + model.offset)))
    return score, int(score >= 0.5), len(passages), [dict(zip(("start", "end", "evidence"), p)) for p in passages]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 50_000,
                   certainty: float = 3.0, neutral: float = 0.3) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic).

    At most ``max_labels`` labelled documents take part, chosen by a hash of doc_id, so the model
    costs the same at any corpus size.  A word gets a weight if its log-odds exceed
    ``MARGIN`` and lie ``certainty`` standard deviations above zero.  Null labels are left out.
    Without labels of both classes every text scores below 0.5.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sizes = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, neutral, 1.0, 1.0, -1.0)
    counts = (known.mapInPandas(count_batch, "key string, toxic int, docs long").groupBy("key")
              .agg(F.sum(F.col("docs") * F.col("toxic")).alias("t"), F.sum(F.col("docs") * (1 - F.col("toxic"))).alias("c")))
    # The prior spreads ten documents over both classes in proportion to the class sizes.
    share = toxic / (toxic + clean)
    t, c = F.col("t") + 10 * share / 5, F.col("c") + 10 * (1 - share) / 5
    odds = F.log(t / (toxic + 2 - t + 1)) - F.log(c / (clean + 2 - c + 1))
    sure = (counts.where("t + c >= 3").select("key", "c", odds.alias("odds"), (odds / F.sqrt(1 / t + 1 / c)).alias("z"))
            .where((F.col("z") >= certainty) & (F.col("odds") > MARGIN)).orderBy("key").collect())
    weights = {row["key"]: round(row["odds"] - MARGIN, 4) for row in sure}
    model = ToxicityModel(weights, neutral, decay_rate([(row["odds"] - MARGIN, row["c"] / clean) for row in sure], neutral), 1.0, 0.0)
    rows = known.select(per_text("value double, size int", partial(partial, evidence_only, model))("text")["value"].alias("value"),
                        "toxic").toPandas()
    slope, offset = logistic(rows["value"].to_numpy(), rows["toxic"].to_numpy())
    return ToxicityModel(weights, neutral, model.decay, slope, offset)


def evidence_only(model: ToxicityModel, text: str) -> tuple[float, int]:
    return evidence(text, model)[0], len(text)


def decay_rate(rates: list[tuple[float, float]], neutral: float) -> float:
    """The x from 0.5 to 3 at which the mean of exp(x * weight) over a clean document's words, a hundred or so, is one."""
    weights = np.array([weight for weight, _ in rates] or [0.0])
    share = np.array([rate for _, rate in rates] or [0.0]) / 100
    rest = max(0.0, 1 - share.sum())
    low, high = 0.5, 3.0
    for _ in range(60):
        mid = (low + high) / 2
        mean = float((share * np.exp(mid * weights)).sum() + rest * math.exp(-mid * neutral))
        low, high = (mid, high) if mean < 1 else (low, mid)
    return low


def logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, classes weighted by their shares."""
    x = np.column_stack([np.clip(values, -CERTAIN, CERTAIN), np.ones(len(values))])
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - p) - 1e-2 * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(max(beta[0], 1e-6)), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` and its toxic passages.

    Only the text is scored; null and empty texts get the score of no evidence.
    """
    scored = per_text(SCHEMA, partial(partial, score_text, model))
    return docs.select("doc_id", scored("text").alias("result")).select("doc_id", "result.*")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows predicted toxic; all columns and other rows stay as they are."""
    scored = per_text(SCHEMA, partial(partial, score_text, model))
    return whole_rows(docs).where(scored("text")["predicted"] == 0).select("row.*")
