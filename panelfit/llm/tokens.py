"""Token ids of whole texts, from the ``tokenizers`` library, an Arrow batch at a time.

Byte-pair vocabularies work word by word: nothing before the start of a run of
white space changes the ids after it. Texts are therefore cut there (and between
a letter and a following mark), each distinct piece is encoded once by the
library and kept for later batches, and the ids are put together with NumPy.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a worker remembers, at some 30 bytes each; beyond that it starts afresh, so memory stays bounded.
MAX_PIECES = 1_000_000
#: Text bytes handled at once.
SLICE_BYTES = 1 << 20
#: Text bytes encoded at once. Each time, the remembered pieces are looked up anew, which larger slices do less often.
ENCODED_BYTES = 4 << 20

_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
# Not an apostrophe (it may belong to a contraction), nor what ends a special token such as <|endoftext|>.
_MARK = np.isin(_BYTE, [ord(c) for c in "!\"#$%&()*+,-./:;<=?@[]^_`{}~"])
_NOT_SPACE = (_BYTE > 32) & (_BYTE < 128)
# First bytes of two-byte characters among which no white space is.
_LEAD = (_BYTE >= 0xC3) & (_BYTE < 0xE0)
_PLAIN_WORD = re.compile(r"[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def worker_state(key, make):
    """``make()``, kept for as long as this Python process lives."""
    kept = sys.modules.setdefault("panelfit_worker_state", types.ModuleType("panelfit_worker_state")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def tokenizer_path(file: str) -> str:
    """``file`` itself if it has a folder, else that file in the folder named by TOKENIZER_DIR."""
    return file if os.path.dirname(file) else os.path.join(os.environ["TOKENIZER_DIR"], file)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    same = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in same]
    return {b: chr(b) for b in same} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Ids of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path(file))
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        # A lower-casing vocabulary also drops the space before a word.
        self.lower = self.tokenizer.normalizer is not None
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        texts = pieces.to_pylist()
        found: list[list[int]] = [[] for _ in texts]
        odd = []
        for i, piece in enumerate(texts):
            if _PLAIN_WORD.fullmatch(piece):
                word = piece.lstrip(" ").lower() if self.lower else piece
                found[i] = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
            else:
                odd.append(i)
        for i, encoded in zip(odd, self.tokenizer.encode_batch_fast([texts[i] for i in odd], add_special_tokens=False)):
            found[i] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.pieces = pa.concat_arrays([self.pieces, pieces])

    def _codes(self, pieces: pa.Array) -> np.ndarray:
        """Each piece's place among the remembered ones."""
        distinct = pieces.dictionary_encode()
        words = distinct.dictionary
        places = pc.fill_null(pc.index_in(words, value_set=self.pieces), -1).to_numpy().copy()
        if len(self.pieces) + int((places < 0).sum()) > MAX_PIECES:
            self._forget()
            places[:] = -1
        new = places < 0
        places[new] = len(self.pieces) + np.arange(int(new.sum()))
        if new.any():
            self._learn(words.filter(pa.array(new)))
        return places[distinct.indices.to_numpy()]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; a null text is empty."""
        pieces, at = cut_pieces(texts)
        if not len(pieces):
            return np.zeros(len(texts), np.int64)
        codes = self._codes(pieces)
        return np.diff(np.concatenate([[0], np.cumsum(np.diff(self.ends)[codes])])[at])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (with the end at last)."""
        pieces, at = cut_pieces(texts)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes = self._codes(pieces)
        sizes = np.diff(self.ends)[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.ends[codes] - total[:-1], sizes) + np.arange(total[-1])], total[at]


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts' pieces, and where each text begins among them."""
    texts = pc.fill_null(texts, "")
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or starts[0] == starts[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[starts[0]: starts[-1]]
    starts = starts - starts[0]
    before, after = data[:-1], data[1:]
    ended = _NOT_SPACE[before]
    ended[1:] |= (before[1:] >= 128) & _LEAD[data[:-2]]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _SPACE[after] & ended | _LETTER[before] & _MARK[after]
    cut[starts] = True
    bounds = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces, np.searchsorted(bounds, starts)


def text_encoder(file: str) -> TextEncoder:
    """This process's encoder for a vocabulary file."""
    return worker_state(("encoder", file), lambda: TextEncoder(file))


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``size`` bytes of text (one longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                # Arrow keeps freed buffers; executors need that memory for their other processes.
                pa.default_memory_pool().release_unused()


def binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Values cut at ``starts``, each part as the bytes of its unsigned 32-bit numbers."""
    data = np.ascontiguousarray(values, "<u4")
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(data)])
