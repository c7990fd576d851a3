"""Quality rules learned as a decision list over text statistics.

All statistics and verdicts are built-in Spark expressions. The list is learned
by sequential covering: a rule grows by the threshold that tells low quality
best, loses the conditions that do not hold up on rows kept aside, and takes the
rows it covers with it, until no rule is precise enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.llm.expressions import let

#: Most labelled rows, on average, that the rules are learned from.
MAX_LABELLED = 20_000
#: Statistics that rules may use; a text without words has 0 in all.
FEATURES = ("symbol_share", "capital_share", "mark_share", "digit_share", "repeat_share", "dup_line_share",
            "word_length", "words")
WORD = r"[^\x20\x09-\x0D]+"

#: A rule: conditions (feature, "<=" or ">", threshold) that must all hold.
Rule = list[tuple[str, str, float]]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more.

    Each window's hash is kept with its place, so sorting brings equal windows
    together and their places are at hand.
    """
    def count(w):
        hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.cast("long").alias("at")))
        again = let(F.sort_array(hashes), lambda s: F.filter(
            s, lambda k, i: (k["h"] == F.get(s, i - 1)["h"]) | (k["h"] == F.get(s, i + 1)["h"])))
        zero = F.lit(0).cast("long")
        return F.aggregate(
            F.sort_array(F.transform(again, lambda k: k["at"])), F.struct(zero.alias("end"), zero.alias("n")),
            lambda a, at: F.struct((at + 3).alias("end"), (a["n"] + 3 - F.greatest(a["end"] - at, zero)).alias("n")),
            lambda a: a["n"])

    return let(words, count)


def add_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole ``text``; all are 0 for a null or empty one.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` and the
    shares in FEATURES. Columns with these names give way.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def left_out(pattern):
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")

    counted = docs.withColumn("_words", let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
        repeated_words(w).alias("repeated")))).withColumns({
            "n_symbols": left_out(r"[#*$%&|<>]+"), "_capitals": left_out(r"\p{Lu}+"), "_marks": left_out(r"[!?]+"),
            "_digits": left_out(r"[0-9]+"),
            "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
            "_lines": F.size(lines)})
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return (counted.withColumns({"n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"),
                                 "n_repeat_words": F.col("_words.repeated")})
            .withColumns({"symbol_share": F.col("n_symbols") / chars, "capital_share": F.col("_capitals") / chars,
                          "mark_share": F.col("_marks") / chars, "digit_share": F.col("_digits") / chars,
                          "repeat_share": F.col("n_repeat_words") / words,
                          "dup_line_share": F.col("n_dup_lines") / F.greatest("_lines", F.lit(1)),
                          "word_length": F.col("word_chars") / words, "words": F.col("n_words").cast("double")})
            .drop("_words", "_capitals", "_marks", "_digits", "_lines"))


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), bool)
    for name, sign, at in rule:
        column = x[:, FEATURES.index(name)]
        held &= column > at if sign == ">" else column <= at
    return held


def _grow(x: np.ndarray, low: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only low quality is covered."""
    rule: Rule = []
    held = np.ones(len(x), bool)
    while low[held].any() and not low[held].all() and len(rule) < 4:
        base, best = np.log2(low[held].mean()), (1e-9, None)
        for j, name in enumerate(FEATURES):
            column = x[held, j]
            for at in np.unique(np.quantile(column, np.linspace(0, 1, 65), method="lower"))[:-1]:
                for sign, mask in ((">", column > at), ("<=", column <= at)):
                    hit, n = low[held][mask].sum(), mask.sum()
                    if hit and (gain := hit * (np.log2(hit / n) - base)) > best[0]:
                        best = gain, (name, sign, float(at))
        if best[1] is None:
            break
        rule.append(best[1])
        held = _covers(rule, x)
    return rule


def _prune(rule: Rule, x: np.ndarray, low: np.ndarray) -> Rule:
    """The leading conditions that do best on rows the rule has not seen."""
    def worth(part):
        held = low[_covers(part, x)]
        return (held.sum() - (~held).sum()) / max(len(held), 1), len(part)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)


def cover(x: np.ndarray, low: np.ndarray, precision: float = 0.95, least: int = 5, most_rules: int = 16) -> list[Rule]:
    """Ordered rules for low quality; each is right on at least ``precision`` of at least ``least`` rows."""
    rules: list[Rule] = []
    aside = np.arange(len(x)) % 3 == 2
    while len(rules) < most_rules and low.any():
        rule = _grow(x[~aside], low[~aside])
        if not rule:
            break
        rule = _prune(rule, x[aside], low[aside])
        held = _covers(rule, x)
        if held.sum() < least or low[held].mean() < precision:
            break
        rules.append(rule)
        x, low, aside = x[~held], low[~held], aside[~held]
    return rules


def learn_quality_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from at most about MAX_LABELLED rows whose ``quality`` is known (1 good, 0 low)."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("quality sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1e6))
    rows = (add_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
            .select("doc_id", "quality", *FEATURES).collect())
    rows.sort(key=lambda r: tuple(r))
    return cover(np.array([r[2:] for r in rows], float).reshape(-1, len(FEATURES)),
                 np.array([r["quality"] == 0 for r in rows], bool))


def is_low_quality(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional expression over the columns of ``add_statistics``."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        held = F.lit(True)
        for name, sign, at in rule:
            held &= F.col(name) > at if sign == ">" else F.col(name) <= at
        verdict = F.when(held, True).otherwise(verdict)
    return verdict


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
