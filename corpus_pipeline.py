"""From stored documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before kept. ``run`` writes every stage's result as Parquet below the folder
named by ``spark.checkpoint.dir`` and reads it back for the next.

A null text is an empty one. The filters judge repeated rows alike, and an empty
table passes through all stages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm import decontaminate, packing, quality_rules, simhash, toxicity
from panelfit.llm.columns import WORD
from panelfit.llm.jobs import table
from panelfit.session import shared_work_dir


def _with_own_names(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no name clashes with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in (
        "doc_id", "text"))).alias("_others"))


def _restored(kept: DataFrame, columns: list[str]) -> DataFrame:
    return kept.select(*(c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the toxicity labels doesn't call toxic."""
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels"))
    return _restored(toxicity.score_toxicity(_with_own_names(docs), model).where("score < 0.5"), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the fixed limits nor the learned quality rules reject."""
    rules = quality_rules.learn_quality_rules(docs, table(spark, sf_dir, "labels"))
    counted = quality_rules.add_statistics(_with_own_names(docs))
    return _restored(counted.where(~quality_rules.base_failed() & ~quality_rules.is_low_quality(rules)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates.

    Repeated rows count once. Different texts under one id stay or go together, and
    rows without an id, which no group can name, only lose exact copies.
    """
    first = simhash.near_duplicates(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id").distinct()
    # The join has brought rows of one id together, so their copies go without another shuffle.
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return named.union(docs.where("doc_id is null").dropDuplicates(["text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item.

    Items of fewer words are left out: a few common words don't show that a
    document holds the item.
    """
    items = table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= 10)
    found = decontaminate.find_benchmark_passages(_with_own_names(docs), items)
    return _restored(found.where(F.size("hit_spans") == 0), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_work_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
