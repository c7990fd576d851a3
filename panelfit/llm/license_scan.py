"""Licence statements in whole texts, by ordered signature rules, in built-in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.llm.expressions import let
from panelfit.llm.license_rules import license_rules

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that are always looked up, each with its label; none can overlap itself.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Every match of a rule holds one of these, so a text without them is left alone.
GATE = (r"(?i)licen[cs]|[de][^a-z0-9]+under|software|gpl|permission|reserved|domain|prohibited|reproduced|commons|"
        r"cc[^a-z0-9]+by|cc0|[^a-z0-9](org|net)(?![a-z0-9])|redistribution|openssl|waived")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(text: Column, pattern: Column, detail: Callable[[Column, Column], Column]) -> Column:
    """``detail(begin, end)`` for every match, in words from 0 (the end not included).

    ``text`` is its words with one space before, between and after them. The
    pattern goes on exactly where the last match ended, so the text is read once.
    Words may hold line separators beyond ASCII, which a dot must match too.
    """
    whole = F.concat(F.lit(r"(?s)\G(.*? )("), pattern, F.lit(")(?= )"))
    pairs = F.zip_with(F.regexp_extract_all(text, whole, F.lit(1)), F.regexp_extract_all(text, whole, F.lit(2)),
                       lambda before, found: F.struct(_spaces(before).alias("before"), _spaces(found).alias("found")))
    zero = F.lit(0).cast("long")
    none = F.filter(F.array(detail(zero, zero)), lambda _: F.lit(False))
    return F.aggregate(
        pairs, F.struct(zero.alias("at"), none.alias("places")),
        lambda acc, x: F.struct((acc["at"] + x["before"] + x["found"]).alias("at"), F.concat(acc["places"], F.array(
            detail(acc["at"] + x["before"] - 1, acc["at"] + x["before"] + x["found"]))).alias("places")),
        lambda acc: acc["places"])


def _detail(rule: Column) -> Callable[[Column, Column], Column]:
    # In this order an array of them sorts by place, then the longer, then the stronger.
    return lambda begin, end: F.struct(begin.alias("begin"), (-end).alias("minus_end"), rule["priority"].alias("priority"),
                                       rule["label"].alias("label"), rule["score"].alias("score"))


def _suppress(found: Column) -> Column:
    """Drop detections inside another; of two that overlap, keep the one of higher priority."""
    def place(kept, new):
        last = F.get(kept, F.size(kept) - 1)
        apart = F.size(kept) == 0
        return (F.when(apart | (new["begin"] >= -last["minus_end"]), F.concat(kept, F.array(new)))
                .when((new["minus_end"] >= last["minus_end"]) | (new["priority"] >= last["priority"]), kept)
                .otherwise(F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new))))

    return let(F.array_sort(F.array_distinct(found)),
               lambda s: F.aggregate(s, F.filter(s, lambda _: F.lit(False)), place))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``detections``.

    Words are runs of ASCII letters, digits and any characters beyond ASCII,
    with A-Z lower-cased; places count them from 0. ``phrases`` lists every
    occurrence (begin, end, label) of PHRASES. ``detections`` are the matches of
    all rules that no stronger or longer one suppresses, each with begin, end,
    label and score. Null and empty texts have no words and empty lists; columns
    with these names give way.
    """
    text = F.coalesce("text", F.lit(""))
    rules = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"),
                               F.lit(priority).alias("priority"), F.lit(score).alias("score"))
                      for label, keyword, pattern, priority, score in license_rules()))

    def phrase(words, label):
        return lambda t: _places(t, F.lit(words), lambda a, b: F.struct(a.alias("begin"), b.alias("end"),
                                                                        F.lit(label).alias("label")))

    def scan(t):
        tried = F.filter(rules, lambda r: F.contains(t, r["keyword"]))
        found = F.flatten(F.transform(tried, lambda r: _places(t, r["pattern"], _detail(r))))
        return F.struct(
            F.concat(*(phrase(words, label)(t) for words, label in PHRASES.items())).alias("phrases"),
            F.transform(_suppress(found), lambda d: F.struct(
                d["begin"].alias("begin"), (-d["minus_end"]).alias("end"), d["label"].alias("label"),
                d["score"].alias("score"))).alias("detections"))

    words = F.concat(F.lit(" "), F.regexp_replace(F.translate(text, UPPER, LOWER), BETWEEN, " "), F.lit(" "))
    single = F.regexp_replace(words, " +", " ")
    scanned = docs.withColumns({"_found": F.when(text.rlike(GATE), let(single, scan)),
                                "n_words": F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long")})
    return scanned.withColumns({c: F.coalesce(f"_found.{c}", F.array()) for c in ("phrases", "detections")}).drop("_found")
