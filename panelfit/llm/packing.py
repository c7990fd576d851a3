"""Packing token sequences into training windows as documents stream by.

Each task keeps a fixed number of open windows. A piece goes into the window
that it fills best; when none has room, the fullest is given out and a fresh one
opened. At the end the windows still open are merged: the emptiest fill up the
fullest, cutting a piece where a window ends. No rows are moved between tasks,
and memory does not grow with the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelfit.llm.tokens import ENCODED_BYTES, slices, text_encoder

#: A piece while it is packed: its document, its first id's place there, its ids, the document's number of ids.
Piece = tuple[object, int, np.ndarray, int]


class OpenWindows:
    """A fixed number of windows that are being filled."""

    def __init__(self, capacity: int, count: int):
        self.capacity, self.count = capacity, count
        self.windows: list[list[Piece]] = []
        self.rooms: list[int] = []

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece of at most ``capacity`` ids; returns a window that had to make room."""
        size, done = len(piece[2]), None
        best = min((r for r in self.rooms if r >= size), default=None)
        if best is None:
            if len(self.windows) == self.count:
                done = self._pop(self.rooms.index(min(self.rooms)))
            self.windows.append([])
            self.rooms.append(self.capacity)
            best = self.capacity
        at = self.rooms.index(best)
        self.windows[at].append(piece)
        self.rooms[at] -= size
        if self.rooms[at] == 0 and done is None:
            done = self._pop(at)
        return done

    def _pop(self, at: int) -> list[Piece]:
        self.rooms.pop(at)
        return self.windows.pop(at)

    def merged(self) -> list[list[Piece]]:
        """All windows still open, merged so that only the last has room left."""
        left = [w for _, w in sorted(zip(self.rooms, self.windows), key=lambda x: x[0])]
        full = []
        while left:
            window = left.pop(0)
            room = self.capacity - sum(len(p[2]) for p in window)
            while room and left:
                doc, start, ids, total = left[-1].pop()
                window.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    left[-1].append((doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
                if not left[-1]:
                    left.pop()
            full.append(window)
        return full


def pack_documents(docs: DataFrame, tokenizer_file: str = "word_bpe_49k.json", end_id: int = 2, capacity: int = 4096,
                   open_windows: int = 64) -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into sequences of at most ``capacity``.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence,
    and ``ids``, the piece's ids as little-endian unsigned 32-bit numbers. A
    null or empty text holds the end id alone; repeated rows are packed as
    often as they occur.
    """
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, T.LongType()) for n in (
        "start", "length", "doc_tokens", "sequence_id", "offset")] + [T.StructField("ids", T.BinaryType())])
    key_type = None

    def run(batches):
        nonlocal key_type
        encoder, windows = text_encoder(tokenizer_file), OpenWindows(capacity, open_windows)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def give(window):
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def table():
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:6]),
                 pa.array(columns[6], pa.binary())], schema.names)

        for batch in slices(batches, ENCODED_BYTES):
            key_type = batch.column("doc_id").type
            ids, at = encoder.encode(batch.column("text"))
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[at[i]: at[i + 1]], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    if done := windows.add((doc, start, own[start: start + capacity], len(own))):
                        give(done)
            yield table()
        for window in windows.merged():
            give(window)
        if rows:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(run, schema)
