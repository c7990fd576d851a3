"""Word collocations of a corpus, counted through its longest windows alone.

Every word starts one window: itself and the words after it, cut short at the end
of a piece. Only these windows are counted. A shorter phrase occurs as often as the
windows that begin with it, so ``ROLLUP`` sums their counts by ever shorter
prefixes, instead of counting phrases of each length anew.

Equal windows are added up within each task, then dealt by all their words but the
last, which brings all windows with one such beginning together. Words that follow
a beginning too rarely to matter are cut off there, and their counts stay with the
beginning. So every sum remains exact, while few rows are left for the rollup.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.session import materialize

#: Ends of pieces: no phrase crosses one.
BREAKS = ".,;:!?\n\v\f\r"
#: Windows that a task adds up at once.
CHUNK = 1_500_000
#: Bytes of text whose windows go into one partition.
PARTITION_BYTES = 8 << 20


def windows(docs: DataFrame, longest: int, text: str = "text", group: str = "lang") -> DataFrame:
    """A row for each word: ``head``, the group, a line break and the window's words but the last possible one,
    and ``last``, that word, or null where the piece ends before it."""
    plain = F.translate(text, string.ascii_uppercase + BREAKS + "\t",
                        string.ascii_lowercase + "\n" * len(BREAKS) + " ")
    pieces = docs.select(F.coalesce(group, F.lit("und")).alias("grp"), F.explode(F.split(plain, "\n")).alias("piece"))
    words = pieces.select("grp", F.filter(F.split("piece", " "), lambda w: w != "").alias("w0"))
    names = [f"w{i}" for i in range(longest)]
    for i, name in enumerate(names[1:], 1):
        words = words.withColumn(name, F.slice("w0", F.lit(i + 1), F.greatest(F.size("w0") - i, F.lit(0))))
    each = words.select("grp", F.inline(F.arrays_zip(*names))).toDF("grp", *names)
    return each.select(F.concat("grp", F.lit("\n"), F.concat_ws(" ", *names[:-1])).alias("head"),
                       F.col(names[-1]).alias("last"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each head, the words that follow it in a chunk: split by spaces, with a tab and their number if over 1."""
    def counted():
        table = pa.Table.from_batches(held).group_by(["head", "last"]).aggregate([([], "count_all")])
        held.clear()
        last, n = pc.fill_null(table["last"], "").combine_chunks(), table["count_all"].combine_chunks()
        often = pc.greater(n, 1)
        numbered = pc.binary_join_element_wise(last.filter(often), n.filter(often).cast(pa.string()), "\t")
        lists = pa.table([table["head"], pc.replace_with_mask(last, often, numbered)], ["head", "next"]).group_by(
            "head").aggregate([("next", "list")])
        # In order, neighbours share their first letters, which compresses the shuffle.
        packed = pa.table([lists["head"], pc.binary_join(lists["next_list"], " ")], ["head", "next"])
        return packed.sort_by("head").to_batches(100_000)

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK:
            yield from counted()
            rows = 0
            # Arrow keeps freed buffers; executors need that memory for their other processes.
            pa.default_memory_pool().release_unused()
    if held:
        yield from counted()


def _unpacked(batch: pa.RecordBatch) -> pa.Table:
    """The windows of a batch of :func:`_add_up`, one a row, with their number."""
    lists = pc.split_pattern(batch.column("next"), " ")
    last, n = lists.flatten(), np.ones(len(lists.flatten()), np.int64)
    often = pc.match_substring(last, "\t").to_numpy(zero_copy_only=False)
    if often.any():
        parts = pc.split_pattern(last.filter(pa.array(often)), "\t")
        n[often] = pc.list_element(parts, 1).cast(pa.int64()).to_numpy()
        last = pc.replace_with_mask(last, pa.array(often), pc.list_element(parts, 0))
    return pa.table([batch.column("head").take(pc.list_parent_indices(lists)), last, pa.array(n)], ["head", "last", "n"])


def _sum(table: pa.Table, *keys: str) -> pa.Table:
    return table.group_by(list(keys)).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def _cut_rare_ends(batches: Iterator[pa.RecordBatch], longest: int, least: int) -> Iterator[pa.RecordBatch]:
    """All windows of a partition, each cut after its last word that ``least`` windows share with it."""
    total, new, rows = None, [], 0
    for batch in batches:
        new.append(_unpacked(batch))
        rows += new[-1].num_rows
        if rows >= max(CHUNK // 4, total.num_rows if total else 0):
            total, new, rows = _sum(pa.concat_tables([*([total] if total else []), *new]), "head", "last"), [], 0
    if new:
        total = _sum(pa.concat_tables([*([total] if total else []), *new]), "head", "last")
    if total is None:
        return
    kept = pc.and_(pc.greater_equal(total["n"], least), pc.not_equal(total["last"], ""))
    whole, rest = total.filter(kept), _sum(total.filter(pc.invert(kept)), "head")
    # A beginning is as frequent as all its windows together, those kept whole included.
    heads = _sum(total.select(["head", "n"]), "head")
    rare = heads.filter(pc.less(heads["n"], least))["head"]
    full = pc.equal(pc.count_substring(rest["head"], " "), longest - 2)
    cut = pc.and_(full, pc.is_in(rest["head"], value_set=rare.combine_chunks()))
    short = pc.if_else(cut, pc.replace_substring_regex(rest["head"], r" ?[^ \n]*$", ""), rest["head"])
    yield from pa.concat_tables([
        pa.table([pc.binary_join_element_wise(whole["head"], whole["last"], " "), whole["n"]], ["window", "n"]),
        _sum(pa.table([short, rest["n"]], ["window", "n"]), "window").select(["window", "n"])]).to_batches(100_000)


def phrase_counts(each: DataFrame, longest: int, least: int, partitions: int) -> DataFrame:
    """Phrases that occur ``least`` times or more, and each group's words as the phrase of size 0.

    ``each`` has a row for every window; returns ``grp``, ``phrase``, ``size`` and ``f``.
    """
    shared = (each.mapInArrow(_add_up, "head string, next string").repartition(partitions, "head")
              .mapInArrow(lambda batches: _cut_rare_ends(batches, longest, least), "window string, n long"))
    names = [f"w{i}" for i in range(longest)]
    text = F.substring_index("window", "\n", -1)
    group = F.left("window", F.length("window") - F.length(text) - 1)
    return (shared.select(group.alias("grp"), F.split(text, " ").alias("words"), "n")
            .select("grp", *(F.nullif(F.get("words", i), F.lit("")).alias(name) for i, name in enumerate(names)), "n")
            .rollup("grp", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
            # The level has a bit for each column summed away, from the last one on.
            .select("grp", F.filter(F.array(*names), lambda w: w.isNotNull()).alias("words"),
                    (F.lit(longest) - F.bit_count("level")).cast("int").alias("size"), "f")
            # A window cut short isn't a phrase of the length asked for.
            .where((F.col("size") == F.size("words")) & ((F.col("size") == 0) | (F.col("f") >= least)))
            .select("grp", F.array_join("words", " ").alias("phrase"), "size", "f"))


def _part(begin: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), begin, length), " ")


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50,
                      top: int = 2000, text: str = "text", group: str = "lang") -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each group of documents.

    Counts cover every document. A phrase seen ``a >= least`` times is cut in two
    after each of its words; with ``l`` and ``r`` occurrences of the two parts, the
    cut scores ``floor(1000000 * a * a / (l * r))``. The lowest score counts, at the
    earliest such cut. A phrase is dropped if a longer one with at least
    ``covered_percent`` of its occurrences contains it. Returns ``lang``, ``rank``
    (from 1; at most ``top``), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the group) and ``score``.

    A null text is empty, a null group is ``und``. Repeated documents count as
    often as they occur; ties go to the greater ``a``, then to the phrase that comes
    first. No documents give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    partitions = max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    phrases = materialize(phrase_counts(windows(docs, longest, text, group), longest, least, partitions))
    total = phrases.where("size = 0").select("grp", F.col("f").alias("n"))
    candidates = phrases.where("size > 1")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    count = phrases.where("size > 0").select("grp", F.col("phrase").alias("part"), F.col("f").alias("c"))
    exact = "decimal(38,0)"
    scored = (cuts.withColumn("part", _part(F.lit(1), F.col("k")))
              .join(count.withColumnRenamed("c", "l"), ["grp", "part"])
              .withColumn("part", _part(F.col("k") + 1, F.col("size") - F.col("k")))
              .join(count.withColumnRenamed("c", "r"), ["grp", "part"])
              .withColumn("score", F.expr(f"(cast(1000000 * cast(f as decimal(16,0)) * f as {exact}))"
                                          f" div cast(cast(l as decimal(19,0)) * r as {exact})"))
              .groupBy("grp", "phrase", "size", F.col("f").alias("a"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: _part(i, m)))))
    covering = (candidates.where("size > 2").select("grp", inner.alias("phrase"), F.col("f").alias("longer"))
                .groupBy("grp", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(covering, ["grp", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))
    rank = F.row_number().over(Window.partitionBy("grp").orderBy(
        F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(total, "grp")
            .select(F.col("grp").alias("lang"), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
