"""Benchmark passages in documents, by Wu-Manber multi-pattern search over words.

Patterns are windows of consecutive benchmark words. For every block of three
words a table says how far the search may move on when a block ends at the
present place: a block that no pattern holds lets it skip nearly a whole window,
so most words of a clean text are never looked at. Where a block ends a pattern,
the patterns in its bucket are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from panelfit.llm.columns import add_columns, words_of

#: Benchmark text searched for at once; a larger benchmark is searched in several passes, so that its tables stay small.
PASS_BYTES = 16 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())]))


class PatternSearch:
    """Tables for patterns of one length."""

    def __init__(self, length: int, block: int = 3):
        self.length, self.block = length, min(block, length)
        self.most = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list[tuple[list[bytes], set]]] = defaultdict(list)

    def add(self, pattern: list[bytes], item) -> None:
        for end in range(self.block, self.length + 1):
            part = tuple(pattern[end - self.block: end])
            self.shift[part] = min(self.shift.get(part, self.most), self.length - end)
        bucket = self.buckets[tuple(pattern[-self.block:])]
        for known, items in bucket:
            if known == pattern:
                items.add(item)
                return
        bucket.append((pattern, {item}))

    def find(self, words: list[bytes]):
        """Where each occurrence begins, with the items that hold it."""
        end, n, block, shift, most = self.length, len(words), self.block, self.shift, self.most
        while end <= n:
            part = tuple(words[end - block: end])
            step = shift.get(part, most)
            if step:
                end += step
                continue
            for pattern, items in self.buckets[part]:
                if words[end - self.length: end] == pattern:
                    yield end - self.length, items
            end += 1


def searches(items: list[tuple], window: int) -> list[PatternSearch]:
    """Search tables for every window of the items; an item of fewer words is one pattern."""
    by_length: dict[int, PatternSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for begin in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, PatternSearch(length)).add(words[begin: begin + length], item)
    return list(by_length.values())


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are the stretches of words (from 0, the end not included)
    covered by any ``window`` consecutive words of a benchmark ``text``, and
    ``hit_items`` the distinct ``item_id`` values with such words. Null and
    empty texts hold no words. Repeated benchmark rows count once.
    """
    texts = benchmark.select("item_id", "text").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    item_type = benchmark.schema["item_id"].dataType
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS),
              T.StructField("hit_items", T.ArrayType(item_type))]
    item_arrow = pa.list_(to_arrow_type(item_type))
    span_arrow = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    keep = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in fields}]
    found = docs
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        items = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
        last = number == passes - 1

        def start(items=items, first=number == 0):
            tables = searches(items.value, window)

            def compute(batch):
                earlier = [] if first else list(zip(batch.column("hit_spans").to_pylist(),
                                                    batch.column("hit_items").to_pylist()))
                sizes, spans, hits = [], [], []
                for i, text in enumerate(batch.column("text").to_pylist()):
                    words = words_of(text)
                    own = [] if first else [(s["begin"], s["end"]) for s in earlier[i][0]]
                    names = set() if first else set(earlier[i][1])
                    for table in tables:
                        for begin, by in table.find(words):
                            own.append((begin, begin + table.length))
                            names |= by
                    sizes.append(len(words))
                    spans.append([{"begin": a, "end": b} for a, b in _merge(own)])
                    hits.append(list(names))
                return [pa.array(sizes, pa.int64()), pa.array(spans, span_arrow), pa.array(hits, item_arrow)]

            return compute

        found = add_columns(found, start, fields, keep if last else [*dict.fromkeys([*keep, "text"])],
                            () if number == 0 else ("hit_spans", "hit_items"))
    return found
