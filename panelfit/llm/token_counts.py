"""Token counts of whole documents, with huge ones encoded in overlapping chunks.

A chunk that begins in the middle of a text may start with wrong tokens, but
from the first white space on that follows a visible character they are right:
byte-pair words never reach across such a place. So neighbouring chunks overlap,
and are spliced at a token that begins at such a place in both encodings. Where
the overlap holds none, it is widened, if need be back to the last splice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelfit.llm.columns import add_columns
from panelfit.llm.tokens import ENCODED_BYTES, text_encoder


def _starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Where in the text each token of one chunk begins."""
    found = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids)) + begin


def _stable(text: str, starts: np.ndarray, low: int) -> np.ndarray:
    """Token starts from ``low`` on at an ASCII space or line break right after a visible ASCII character."""
    return np.array([p for p in np.unique(starts[starts > low]).tolist()
                     if text[p] in " \n" and "!" <= text[p - 1] <= "~"], np.int64)


def count_by_chunks(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, never encoding much more than ``chunk`` characters at once."""
    total, sure, end = 0, 0, min(chunk, len(text))
    left = _starts(tokenizer, text, 0, end)
    while end < len(text):
        wide = overlap
        reach = min(len(text), end + max(chunk - overlap, end - sure))
        while True:
            begin = max(sure, end - wide)
            right = _starts(tokenizer, text, begin, reach)
            if begin == sure:  # widened back to the last splice: this encoding replaces the left one
                splice = sure
                break
            shared = np.intersect1d(_stable(text, left, begin), _stable(text, right, begin))
            if len(shared):
                splice = int(shared[len(shared) // 2])
                break
            wide *= 4
        total += int(((left >= sure) & (left < splice)).sum())
        left, sure, end = right, splice, reach
    return total + int((left >= sure).sum())


def count_tokens(docs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json", chunk: int = 32_768,
                 overlap: int = 512, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole ``text``.

    Null and empty texts count 0. Texts of more than ``chunk`` characters are
    encoded in chunks. ``tokenizer_file`` is a path, or a file in the folder
    that TOKENIZER_DIR names.
    """
    def start():
        encoder = text_encoder(tokenizer_file)

        def compute(batch):
            texts = pc.fill_null(batch.column("text"), "")
            long = pc.greater(pc.utf8_length(texts), chunk)
            counts = encoder.lengths(pc.if_else(long, "", texts))
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)).tolist():
                counts[i] = count_by_chunks(encoder.tokenizer, texts[i].as_py(), chunk, overlap)
            return [pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts, pa.int64())]

        return compute

    return add_columns(docs, start, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())],
                       keep, size=ENCODED_BYTES)
