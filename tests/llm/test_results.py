"""The counts and digests of whole tables, and what each pipeline stage keeps, against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from linecraft.llm import queries

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{tables}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def items(spark, tables):
    return {row["item_id"]: row["text"] or "" for row in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}


def result(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: tuple(row)[1:] for row in rows}


def without_shared_lines(texts):
    """Number of lines, number of dropped lines and what is left of each text."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    left = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc_id]
        left[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return left


def fingerprints(texts):
    made = {}
    for doc_id, text in texts.items():
        words = [word for word in re.split(f"[{SPACE}]+", text.translate(LOWER)) if word]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        made[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return made


def components(marks):
    smallest = {}
    for doc_id in sorted(marks):
        if doc_id not in smallest:
            waiting = [doc_id]
            smallest[doc_id] = doc_id
            while waiting:
                mark = marks[waiting.pop()]
                near = [other for other in marks if other not in smallest and (marks[other] ^ mark).bit_count() <= 2]
                smallest.update(dict.fromkeys(near, doc_id))
                waiting += near
    return smallest


def leaks(texts, items):
    """Number of words, number of words inside benchmark windows and the items found, for each text."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
    windows = defaultdict(set)
    for item, text in items.items():
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i:i + 13])].add(item)
    lengths, found = {len(window) for window in windows}, {}
    for doc_id, text in texts.items():
        own, hit, there = words(text), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if names := windows.get(tuple(own[i:i + length])):
                    hit.update(range(i, i + length))
                    there |= names
        found[doc_id] = len(own), len(hit), sorted(map(str, there))
    return found


def test_repeated_passages(spark, tables, texts):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                gone[start:start + 100] = b"\x01" * 100
            seen.add(data[start:start + 100])
        expected[doc_id] = len(data), sum(gone), len(re.findall(b"\x01+", gone)), digest(bytes(b for b, cut in zip(data, gone) if not cut))
    assert result(queries.repeated_passages(spark, tables), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_shared_lines(spark, tables, texts):
    expected = {doc_id: (n, dropped, digest(kept)) for doc_id, (n, dropped, kept) in without_shared_lines(texts).items()}
    assert result(queries.shared_lines(spark, tables), "n_lines", "n_dropped", "kept_sha256") == expected


def test_secrets(spark, tables, texts):
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
        "hex": (r"[0-9a-f]+", 0, 0, 32),
    }
    expected = {}
    for doc_id, text in texts.items():
        spans = [(match.start(), order, kind, match.end()) for order, (kind, (pattern, flags, group, least)) in enumerate(kinds.items())
                 for match in re.finditer(pattern, text, flags) if len(match[group]) >= least]
        n = Counter(kind for _, _, kind, _ in spans)
        expected[doc_id] = n["assign"], n["access"], n["hex"], digest(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
    assert result(queries.secrets(spark, tables), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_near_duplicates(spark, tables, texts):
    marks = fingerprints(texts)
    groups = components(marks)
    assert result(queries.near_duplicates(spark, tables), "fingerprint", "component_id") == {i: (f"{marks[i]:016x}", groups[i]) for i in texts}


def test_benchmark_leaks(spark, tables, texts, items):
    expected = {doc_id: (n, hit, len(there), digest(",".join(there)), hit > 0 and 20 * hit >= n) for doc_id, (n, hit, there) in leaks(texts, items).items()}
    assert result(queries.benchmark_leaks(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_pipeline_stages(spark, tables, texts, items):
    """Each stage alone over all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = {name: stage(spark, docs, tables) for name, stage in corpus_pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in stages.items() if name != "tokens")
    kept = {name: {row["doc_id"]: row["text"] or "" for row in df.select("doc_id", "text").collect()} for name, df in stages.items() if name != "tokens"}

    toxic = result(queries.toxic_texts(spark, tables), "predicted")
    assert kept["toxicity"] == {i: text for i, text in texts.items() if toxic[i] == (0,)}
    assert kept["line dedup"] == {i: text for i, (_, _, text) in without_shared_lines(texts).items()}
    groups = components(fingerprints(texts))
    assert Counter(groups[i] for i in kept["near duplicates"]) == Counter(set(groups.values()))
    assert kept["decontamination"] == {i: texts[i] for i, (n, hit, _) in leaks(texts, items).items() if not (hit > 0 and 20 * hit >= n)}
    assert stages["tokens"].count() == len(texts)
