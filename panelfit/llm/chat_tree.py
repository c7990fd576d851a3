"""Conversations as token trees: what several share at their start is stored and trained on once.

Conversations are sorted by their turns, so those that begin alike stand side by
side, and are cut into packs. In a pack each turn is a node; a node that several
conversations pass through is written once, in depth-first order. A node's
position ids go on from its parent's, and it may attend only to itself and to
the stretches of its ancestors. Where many conversations share a start, they
spread over as many packs as their size asks for, each with its own copy of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelfit.llm.tokens import tokenizer_path, worker_state

#: Strings that mark turns, here or in other common templates, with any backslashes after their first character.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
TURN = re.compile(r"<\|turn ([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

PACK = ("ids binary, position_ids binary, nodes array<struct<parent:int,begin:int,end:int,position:int,"
        "loss_begin:int,loss_end:int,attends:array<struct<begin:int,end:int>>>>, "
        "leaves array<struct<conv_id:long,node:int>>")


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left; ``unescape`` takes it out again."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def turn_parts(role: str | None, text: str | None) -> tuple[str, str, str]:
    """A formatted turn as its opening, its escaped text and its end; a null role or text is empty."""
    role = (role or "").replace("\\", "\\\\").replace("|", "\\p")
    return f"<|turn {role}|>\n", escape(text or ""), "<|end|>\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], role), unescape(text))
            for role, text in TURN.findall(formatted)]


def _tokenizer(file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(file))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _extend(stretches: list[dict], begin: int, end: int) -> list[dict]:
    """Ancestors' stretches of ids and one more, joined with the last where they touch."""
    if stretches and stretches[-1]["end"] == begin:
        return [*stretches[:-1], {"begin": stretches[-1]["begin"], "end": end}]
    return [*stretches, {"begin": begin, "end": end}]


class Pack:
    """The nodes of one pack while conversations are added in sorted order."""

    def __init__(self):
        self.ids: list[int] = []
        self.positions: list[np.ndarray] = []
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple, int]] = []

    def add(self, conv_id, turns: list[tuple], encode) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            opening, text, end = encode(turn)
            parent = self.path[-1][1] if self.path else -1
            before = self.nodes[parent] if self.path else None
            position = before["position"] + before["end"] - before["begin"] if before else 0
            begin, size = len(self.ids), len(opening) + len(text) + len(end)
            loss = begin + len(opening)
            self.ids += opening + text + end
            self.positions.append(np.arange(position, position + size, dtype="<u4"))
            self.nodes.append({
                "parent": parent, "begin": begin, "end": begin + size, "position": position, "loss_begin": loss,
                "loss_end": loss + (len(text) if turn[0] == "assistant" else 0),
                "attends": _extend(before["attends"] if before else [], begin, begin + size)})
            self.path.append((turn, len(self.nodes) - 1))
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1] if turns else -1})

    def row(self) -> dict:
        return {"ids": np.array(self.ids, "<u4").tobytes(),
                "position_ids": b"".join(p.tobytes() for p in self.positions), "nodes": self.nodes,
                "leaves": self.leaves}


def build_chat_trees(conversations: DataFrame, tokenizer_file: str = "byte_bpe_50k.json",
                     pack_tokens: int = 32_768) -> DataFrame:
    """Format, encode and merge conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns follow ``turn`` (null first; equal ones by role, then text), and
    repeated rows are turns of their own. Each row returned is a pack of about
    ``pack_tokens`` ids: ``ids`` and ``position_ids`` (little-endian unsigned
    32-bit numbers), ``nodes`` with the loss on the texts of assistant turns and
    the stretches they attend to, and ``leaves``, each conversation's last node.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    whole = (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
             # One hash a turn: equal beginnings stand together, and a start that very many share can still be cut.
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    n = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = whole.repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    schema = to_arrow_schema(T.StructType.fromDDL(PACK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pack = worker_state(("chat", tokenizer_file), lambda: _tokenizer(tokenizer_file)), Pack()

        def encode(turn):
            return [e.ids for e in tokenizer.encode_batch(list(turn_parts(*turn)), add_special_tokens=False)]

        for batch in batches:
            for row in batch.select(["conv_id", "turns"]).to_pylist():
                pack.add(row["conv_id"], [(t["role"], t["text"]) for t in row["turns"]], encode)
                if len(pack.ids) >= pack_tokens:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema)
                    pack = Pack()
        if pack.leaves:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    return near.mapInArrow(run, PACK)


def read_conversations(packs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json") -> DataFrame:
    """Every conversation of the packs, from its ids alone: ``conv_id``, ``formatted``, its ``turns`` (role, text)
    and ``loss_text``, the unescaped text under the loss mask."""
    def run(batches):
        tokenizer = worker_state(("chat", tokenizer_file), lambda: _tokenizer(tokenizer_file))

        def decode(ids):
            return tokenizer.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            for pack in batch.to_pylist():
                ids, nodes = np.frombuffer(pack["ids"], "<u4"), pack["nodes"]
                texts = [decode(ids[n["begin"]: n["end"]]) for n in nodes]
                losses = [unescape(decode(ids[n["loss_begin"]: n["loss_end"]])) for n in nodes]
                rows = []
                for leaf in pack["leaves"]:
                    path, node = [], leaf["node"]
                    while node >= 0:
                        path.append(node)
                        node = nodes[node]["parent"]
                    path.reverse()
                    formatted = "".join(texts[i] for i in path)
                    rows.append((leaf["conv_id"], formatted, parse_turns(formatted), "".join(losses[i] for i in path)))
                ids_, formatted_, turns_, loss_ = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids_, pa.int64()), pa.array(formatted_, pa.string()),
                    pa.array([[{"role": r, "text": t} for r, t in x] for x in turns_],
                             pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                    pa.array(loss_, pa.string())], ["conv_id", "formatted", "turns", "loss_text"])

    return packs.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, "
                                 "loss_text string")
