"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts that nobody marked are not clean; some are toxic too. The classifier
therefore minimises the non-negative risk for positive and unlabelled data: the
loss of unlabelled texts as clean ones, less the share (the class prior) that
toxic texts have in it, never below zero. It is a logistic model in NumPy over
the presence of words and word beginnings.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.llm.columns import add_columns, words_of
from panelfit.session import materialize

#: Most rows, on average, that the model is fitted on.
MAX_TOXIC, MAX_UNLABELLED = 4_000, 12_000
#: Most words and word beginnings in a model, and fewest toxic texts that hold one.
MAX_TERMS, LEAST_TEXTS = 4_096, 3


def terms_of(text: str | None) -> set[bytes]:
    """Distinct words, and their first 3 to 6 bytes marked with a star."""
    words = set(words_of(text))
    return words.union(*({w[:k] + b"*" for w in words if len(w) > k} for k in (3, 4, 5, 6)))


@dataclass
class ToxicityModel:
    """Weights of terms; a text's score is the logistic function of their sum."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & terms_of(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(map(self.weights.__getitem__, sorted(found))), -50, 50))))


def fit_weights(rows: list[np.ndarray], toxic: np.ndarray, terms: int, prior: float, steps: int = 400,
                rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk over texts given as arrays of their terms' numbers (Adam, whole batches)."""
    sizes = np.array([len(r) for r in rows])
    owner, column = np.repeat(np.arange(len(rows)), sizes), np.concatenate([*rows, np.zeros(0, int)]).astype(int)
    w, first, second = np.zeros(terms + 1), np.zeros(terms + 1), np.zeros(terms + 1)
    w[-1] = np.log(prior / (1 - prior))
    share_p, share_u = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[column], len(rows)) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        as_clean = np.logaddexp(0, z)
        rest = share_u @ as_clean - prior * (share_p @ as_clean)
        slope = (share_u - prior * share_p) * chance
        # Below zero the unlabelled part fits noise: step back from it.
        slope = slope + prior * share_p * (chance - 1) if rest >= 0 else -slope
        grad = np.append(np.bincount(column, slope[owner], terms) + decay * w[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sample(rows: DataFrame, most: int, count: int) -> DataFrame:
    """About ``most`` of ``count`` rows, chosen by a hash of ``doc_id``."""
    share = min(1.0, most / max(count, 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1e6))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on at most about MAX_TOXIC toxic and MAX_UNLABELLED other rows of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic`` (1, 0 or null). Only toxic rows
    serve as examples; the others merely tell the class prior. Without any toxic
    row, or without a term common enough among them, every text scores near 0.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, positive = known.agg(F.count("*"), F.sum("toxic")).first()
    if not positive:
        return ToxicityModel({}, -10.0)
    prior = min(max(positive / total, 1e-3), 0.9)
    chosen = _sample(known.where("toxic = 1"), MAX_TOXIC, positive).select("doc_id")
    texts = docs.select("doc_id", "text")
    sample = materialize(
        texts.join(F.broadcast(chosen), "doc_id").withColumn("toxic", F.lit(True))
        .union(_sample(texts, MAX_UNLABELLED, docs.count()).withColumn("toxic", F.lit(False))))

    def count(batches):
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(terms_of(text))
        for toxic, counts in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64()),
                                              pa.array([toxic] * len(counts), pa.bool_())], ["term", "n", "toxic"])

    n_toxic, n_rest = sample.agg(F.count_if(F.col("toxic")), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_rest:
        return ToxicityModel({}, -10.0)
    counts = sample.select("text", "toxic").mapInArrow(count, "term binary, n long, toxic boolean").groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("p"),
        F.coalesce(F.sum(F.when(~F.col("toxic"), F.col("n"))), F.lit(0)).alias("u"))
    p, u = F.col("p") / n_toxic, F.col("u") / n_rest
    # Terms that mark toxic texts: how much surer, in standard errors, they are there than among all texts.
    apart = (p - u) / F.sqrt(u * (1 - u) / n_toxic + 1 / n_toxic**2)
    best = counts.where(F.col("p") >= LEAST_TEXTS).orderBy(apart.desc(), "term").limit(MAX_TERMS).select("term")
    terms = {bytes(r["term"]): i for i, r in enumerate(best.collect())}

    def number(batches):
        for batch in batches:
            found = [sorted(terms[t] for t in terms.keys() & terms_of(x)) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "found"])

    rows = sample.select("text", "toxic").mapInArrow(number, "toxic boolean, found array<int>").collect()
    rows.sort(key=lambda r: (r["toxic"], r["found"]))
    w, bias = fit_weights([np.array(r["found"], int) for r in rows], np.array([r["toxic"] for r in rows]),
                          len(terms), prior)
    return ToxicityModel(dict(zip(terms, w.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of each whole text; null and empty texts score as one without words."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda batch: [pa.array([held.value.score(t) for t in batch.column("text").to_pylist()], pa.float64())]

    return add_columns(docs, start, [T.StructField("score", T.DoubleType())], keep)
