"""Build small landed line tables inside tests."""

from __future__ import annotations

import datetime as dt

from linecraft.sources import LINE_SCHEMA


def landed(spark, files: dict[str, list[str]], landed_at: dict[str, dt.datetime] | None = None):
    """A line table from ``{file_name: [line, ...]}``, with UTF-8 byte offsets."""
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        t = (landed_at or {}).get(name, dt.datetime(2005, 1, 1) + dt.timedelta(days=i))
        offset = 0
        for line in lines:
            rows.append((name, offset, line, t))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


def corpus(spark, lines: list[str], name: str = "corpus/news/b0/doc_1.txt"):
    return landed(spark, {name: lines})
