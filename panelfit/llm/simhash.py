"""Near-duplicate documents by 64-bit SimHash, found through a perfect Golay code.

Fingerprints that differ in two bits at most must meet under some key. The 64
bits are cut into segments of 23, 23 and 18 bits. Two errors leave at least one
segment whole; another one has two errors at most. The binary Golay code of 23
bits places every word at most 3 bits from exactly one of its 4,096 codewords,
and two words two bits apart always share a codeword within 4 bits of both. So
a key is one whole segment and the number of a nearby codeword of another one:
one or six keys for each choice of the whole segment, about 30 bits strong.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.llm.columns import add_columns
from panelfit.llm.components import connected_components
from panelfit.session import materialize

#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Keys under which more fingerprints meet than this are linked through shared neighbours instead of in pairs.
LARGE_KEY = 50


def _fingerprint(text: str | None, words_per_shingle: int, digest) -> int:
    words = text.encode().translate(LOWER_BYTES).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words_per_shingle, len(words))
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, words_per_shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the SimHash ``fingerprint`` (a 64-bit integer) of each whole text.

    Words are split at ASCII white space, with A-Z lower-cased. Every shingle
    votes with its XXH64 as often as it occurs; a text of fewer words is one
    shingle, and one without words has the fingerprint 0.
    """
    def start():
        from xxhash import xxh64_intdigest

        return lambda batch: [pa.array([_fingerprint(t, words_per_shingle, xxh64_intdigest)
                                        for t in batch.column("text").to_pylist()], pa.int64())]

    return add_columns(docs, start, [T.StructField("fingerprint", T.LongType())], keep)


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY << (bit - 11)
    return word


def nearby_codewords() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a word, and for each remainder the errors of up to 4 bits
    that lead to a codeword: one error of up to 2 bits, or one of 3 and five of 4 (one alone is repeated)."""
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors[_remainder(word)].append(word)
    return (np.array([_remainder(w) for w in range(4096)]), np.array([_remainder(w << 12) for w in range(2048)]),
            np.array([e * 6 if len(e) == 1 else e for e in errors]))


def _with_keys(prints: DataFrame) -> DataFrame:
    """A row for each key of each fingerprint."""
    tables = nearby_codewords()

    def run(batches):
        low, high, errors = tables
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            segments = [(prints >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64)
                        for s, n in ((0, 23), (23, 23), (46, 18))]
            keys, rows = [], []
            for number, (whole, near) in enumerate(((0, 1), (1, 0), (2, 0))):
                word = segments[near]
                codewords = (word[:, None] ^ errors[low[word & 4095] ^ high[word >> 12]]) >> 11
                key = number << 40 | segments[whole][:, None] << 12 | codewords
                once = np.ones(key.shape, bool)
                once[:, 1:] = codewords[:, 1:] != codewords[:, :1]
                keys.append(key[once])
                rows.append(np.nonzero(once)[0])
            found = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), *(batch.column(c).take(found) for c in ("fingerprint", "first"))],
                ["key", "fingerprint", "first"])

    return prints.select("fingerprint", "first").mapInArrow(run, "key long, fingerprint long, first long")


def link_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the ``first`` documents of distinct fingerprints at most two bits apart.

    A key under which many fingerprints meet is not joined with itself: its
    fingerprints go under each word one bit away from them (at most 65 can share
    one, and any two that do are two bits apart at most), and are linked to the
    smallest there. Both ways keep every component whole.
    """
    if max_distance > 2:
        raise ValueError("the keys guarantee fingerprints at most 2 bits apart")
    keyed = materialize(_with_keys(prints))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("n") <= LARGE_KEY)
    left, right = (few.select("key", F.col("fingerprint").alias(f"f{s}"), F.col("first").alias(s)) for s in "ab")
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    pairs = left.join(right, "key").where((F.col("a") < F.col("b")) & (near <= max_distance)).select("a", "b")
    flips = [0] if max_distance < 1 else [0, *(1 << b if b < 63 else -(1 << 63) for b in range(64))]
    words = (shared.where(F.col("n") > LARGE_KEY).select("fingerprint", "first").distinct()
             .select("first", F.explode(F.transform(F.array(*map(F.lit, flips)),
                                                    lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("word")))
    if max_distance == 1:  # a neighbour that is itself a fingerprint, not a word between two
        words = words.join(prints.select(F.col("fingerprint").alias("word")), "word", "left_semi")
    least = words.groupBy("word").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = words.join(least, "word").where("first <> b").select(F.col("first").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; the component is the smallest ``doc_id`` reachable. Equal
    fingerprints are first brought down to one, so copies cost nothing more.
    """
    prints = materialize(add_fingerprint(docs.select(F.col("doc_id").cast("long"), "text"), words_per_shingle,
                                         keep=["doc_id"]))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    components = connected_components(link_fingerprints(distinct, max_distance))
    placed = distinct.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")
