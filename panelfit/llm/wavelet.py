"""Token files that answer questions without being unpacked: a wavelet matrix per shard.

A shard's ids are stored as bit planes, highest bit first. After each plane the
ids are split stably, those with a 0 before those with a 1, so that counting
ones in a plane (helped by a stored count every 4,096 bits) leads from any place
to the next plane. That gives single ids, counts of an id in any stretch and the
place of its n-th occurrence from the compressed planes alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.tokens import ENCODED_BYTES, binary_column, slices, text_encoder

BLOCK = 4096


class WaveletMatrix:
    """A succinct sequence of unsigned ids."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.ones = [np.concatenate([[0], np.cumsum(np.add.reduceat(
            np.bitwise_count(p), np.arange(0, len(p), BLOCK // 8), dtype=np.int64))]) if n else np.zeros(1, np.int64)
            for p in planes]
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >> bits:
            raise ValueError(f"id {int(ids.max())} needs more than {bits} bits")
        planes, split = [], np.empty_like(ids)
        for level in reversed(range(bits)):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            high = ids[ones]
            zeros = len(ids) - len(high)
            np.compress(~ones, ids, out=split[:zeros])
            split[zeros:] = high
            ids, split = split, np.empty_like(ids) if level == bits - 1 else ids
        return cls(len(ids), planes)

    @classmethod
    def from_bytes(cls, n: int, bits: int, data: bytes) -> WaveletMatrix:
        return cls(n, list(np.frombuffer(data, np.uint8).reshape(bits, -1)))

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        found = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            zeros = self.n - int(ones.sum())
            before = np.empty_like(found)
            before[~ones] = found[:zeros]
            before[ones] = found[zeros:] | found.dtype.type(1 << level)
            found = before
        return found

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, plane = at // BLOCK, self.planes[level]
        part = plane[block * BLOCK // 8: at // 8]
        last = int(plane[at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(self.ones[level][block]) + int(np.bitwise_count(part).sum()) + last.bit_count()

    def access(self, at: int) -> int:
        """The id at one place."""
        found = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> at % 8 & 1, self._rank(level, at)
            found, at = found << 1 | bit, self.zeros[level] + ones if bit else at - ones
        return found

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            low, high = self._rank(level, begin), self._rank(level, end)
            one = value >> (len(self.planes) - 1 - level) & 1
            begin, end = (self.zeros[level] + low, self.zeros[level] + high) if one else (begin - low, end - high)
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``begin`` to before ``end``."""
        a, b = self._range(value, begin, self.n if end is None else end)
        return max(b - a, 0)

    def select(self, value: int, nth: int) -> int:
        """The place of an id's occurrence number ``nth``, from 0; -1 if there are fewer."""
        begin, end = self._range(value, 0, self.n)
        if nth >= end - begin:
            return -1
        at = begin + nth
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            at, low, high = at - self.zeros[level] * one, 0, self.n
            while low < high:  # the first place with more than ``at`` such bits up to it
                mid = (low + high) // 2
                ones = self._rank(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > at else (mid + 1, high)
            at = low
        return at


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str = "byte_bpe_50k.json", end_id: int = 0,
                       shard_ids: int = 4 << 20) -> None:
    """Encode documents in ascending ``doc_id`` order and write their ids as Parquet files of shards.

    Each row is a shard of about ``shard_ids`` ids: ``shard`` (ascending with
    the documents), ``doc_ids``, ``ends`` (ids up to the end of each document),
    ``n_ids``, ``bits`` and ``planes``, the bit planes of its wavelet matrix, as many
    as the vocabulary's largest id and ``end_id`` need. Every document ends with
    ``end_id``; a null or empty text is that id alone.
    """
    def run(batches):
        encoder, shard = text_encoder(tokenizer_file), TaskContext.get().partitionId() << 32
        doc_ids, sizes, parts, held = [], [], [], 0
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        kind = np.uint16 if bits <= 16 else np.uint32

        def row():
            ids = np.concatenate(parts)
            ends = np.cumsum(np.concatenate(sizes))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([np.concatenate(doc_ids)], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                 pa.array([bits], pa.int32()), pa.array([WaveletMatrix.of(ids, bits).to_bytes()], pa.binary())],
                ["shard", "doc_ids", "ends", "n_ids", "bits", "planes"])

        for batch in slices(batches, ENCODED_BYTES):
            ids, at = encoder.encode(batch.column("text"))
            doc_ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            sizes.append(np.diff(at) + 1)
            own = np.full(len(ids) + batch.num_rows, end_id, kind)
            # Each document's ids move on by the end ids before them.
            own[np.arange(len(ids)) + np.repeat(np.arange(batch.num_rows), np.diff(at))] = ids
            parts.append(own)
            held += len(parts[-1])
            if held >= shard_ids:
                yield row()
                doc_ids, sizes, parts, held, shard = [], [], [], 0, shard + 1
        if parts:
            yield row()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "shard long, doc_ids array<long>, ends array<long>, n_ids long, bits int, planes binary")
     .write.parquet(path))


def read_token_shards(spark, path: str) -> DataFrame:
    """Every document of written shards: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers)."""
    shards = spark.read.parquet(path)
    before = shards.select("shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("before"))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                def get(name, row=i, batch=batch):
                    return batch.column(name)[row]

                ends = np.concatenate([[0], get("ends").values.to_numpy()])
                ids = WaveletMatrix.from_bytes(get("n_ids").as_py(), get("bits").as_py(), get("planes").as_buffer()).ids()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends) - 1, get("shard").as_py())), get("doc_ids").values,
                     pa.array(ends[:-1]), pa.array(np.diff(ends)), binary_column(ids, ends)],
                    ["shard", "doc_id", "local", "n_tokens", "ids"])

    docs = shards.mapInArrow(run, "shard long, doc_id long, local long, n_tokens long, ids binary")
    # One row a shard, so 16 bytes for megabytes of text; only beyond a million shards are the documents shuffled.
    before = F.broadcast(before) if shards.count() < 1_000_000 else before
    return docs.join(before, "shard").select("doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens",
                                             "ids")
