"""Jobs over the stored text tables, each ``job(spark, root)`` with the tables as Parquet below ``root``."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm import (
    collocations,
    decontaminate,
    hash_forest,
    license_scan,
    packing,
    quality_rules,
    shards,
    simhash,
    token_counts,
    toxicity,
    wavelet,
)
from panelfit.session import shared_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, and where the three most common licence names stand in it."""
    found = license_scan.scan_licenses(table(spark, root, "documents").select("doc_id", "text"))
    begins, names = F.transform("phrases", lambda p: p["begin"]), F.transform("phrases", lambda p: p["label"])
    detected = F.transform("detections", lambda d: d["label"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(begins).alias("first_word"),
        F.array_max(begins).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, detected)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it is longer than 512 tokens."""
    counted = token_counts.count_tokens(table(spark, root, "documents"), keep=["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: where each piece lies, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def stored_token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token shards and read back: place, length and checksum of each one's ids."""
    path = f"{shared_work_dir(spark)}/token-shards-{uuid4().hex}"
    wavelet.write_token_shards(table(spark, root, "documents"), path)
    return wavelet.read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 16 written shards and read back: each one's shard and slot."""
    path = f"{shared_work_dir(spark)}/shards-{uuid4().hex}"
    shards.write_shuffled_shards(table(spark, root, "documents").select("doc_id", "text"), path)
    text = F.coalesce("text", F.lit(""))
    return shards.read_shuffled_shards(spark, path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shards.shard_of(F.col("doc_id"), 17).alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of ten words that a benchmark item has too."""
    found = decontaminate.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"),
                                                  keep=["doc_id"])
    items = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"))


def held_out() -> F.Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, by a model that knows the labels of four fifths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs.where(~held_out()), table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    rules = quality_rules.learn_quality_rules(docs, table(spark, root, "labels"))
    return quality_rules.add_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"),
        (~quality_rules.base_failed() & ~quality_rules.is_low_quality(rules)).alias("kept"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every fiftieth one."""
    vectors = table(spark, root, "embeddings")
    return hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents."""
    return collocations.find_collocations(table(spark, root, "documents").select("text", "lang"))
