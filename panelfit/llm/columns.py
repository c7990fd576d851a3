"""Adding columns that are computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelfit.llm.tokens import SLICE_BYTES, slices

#: Words of letters and digits, and of any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE = range(256)
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in _BYTE)


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and any other characters beyond ASCII, with A-Z lower-cased."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def add_columns(docs: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list]], fields: list[T.StructField],
                keep: list[str] | None = None, read: tuple[str, ...] = (), size: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with ``fields`` added, computed about ``size`` bytes of ``text`` at a time.

    ``start`` runs once in each task and returns the function from a record
    batch to the new columns. ``keep`` names the columns to carry over (all by
    default); a carried column with the name of a new one gives way to it.
    ``read`` names further columns that the function needs.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    names = schema.names

    def run(batches):
        compute = start()
        for batch in slices(batches, size):
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + compute(batch), names)

    return docs.select(*dict.fromkeys([*keep, "text", *read])).mapInArrow(run, schema)
