"""Text operators against plain Python on small made-up rows with nulls, copies, odd characters and clashing names."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelfit.llm import decontaminate, license_scan, packing, quality_rules, shards, simhash, token_counts, tokens, toxicity, wavelet
from panelfit.llm.chat_tree import build_chat_trees, escape, read_conversations, unescape
from panelfit.llm.components import connected_components
from panelfit.llm.license_rules import license_rules
from panelfit.llm.tokens import text_encoder

NARROW = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    draw = random.Random(7)
    words = ["the", "Réseau", "of", "MIT", "license", "data", "x|y", "a&b", "don't", "42", "ünder", "日本"]
    long = " ".join(draw.choice(words) + draw.choice(["", ".", "\n", "  "]) for _ in range(9_000))
    return [None, "", " ", "one", "The MIT License, Version 2. mit-license!", long, long, "<|endoftext|> a  <|endoftext|>",
            "GNU General Public License; Apache  License", "a\nb\na\n\nb c d a b c d", "  lead and trail \n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.5) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double").repartition(3)


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _all(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_ids_and_chunked_counts_equal_the_library(docs):
    texts = _texts()
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = text_encoder(file).tokenizer
        want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
        for chunk, overlap in ((32_768, 512), (300, 4)):
            got = _all(token_counts.count_tokens(docs, file, chunk, overlap))
            if file.startswith("byte") or chunk > 1_000:
                assert [got[i]["n_tokens"] for i in range(len(texts))] == want
            assert got[0]["n_words"] == "clash"


def test_a_text_without_white_space_is_counted_by_widening():
    tokenizer = text_encoder("byte_bpe_50k.json").tokenizer
    text = "ab1!" * 3_000
    assert token_counts.count_by_chunks(tokenizer, text, 500, 16) == len(tokenizer.encode(text).ids)


def test_packing_places_each_id_once(docs):
    tokenizer = text_encoder("word_bpe_49k.json").tokenizer
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(_texts())}
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, capacity=256, open_windows=4).collect():
        found[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for doc, want in ids.items():
        assert sum((found[doc][s] for s in sorted(found[doc])), []) == want
    for parts in sequences.values():
        assert all(at == sum(n for o, n in parts.items() if o < at) for at in parts) and sum(parts.values()) <= 256
    assert sum(len(w) for w in ids.values()) > 0.9 * 256 * len(sequences)


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 40, 9_000).astype(np.uint16)
    held = wavelet.WaveletMatrix.from_bytes(len(ids), 16, wavelet.WaveletMatrix.of(ids, 16).to_bytes())
    assert (held.ids() == ids).all()
    for at in (0, 7, 4_095, 4_096, 8_999):
        assert held.access(at) == ids[at]
        assert held.count(int(ids[at]), 5, at) == int((ids[5:at] == ids[at]).sum())
    places = np.flatnonzero(ids == 3)
    assert [held.select(3, n) for n in (0, 50, len(places))] == [places[0], places[50], -1]


def test_token_shards_read_back(spark, docs, out_dir):
    wavelet.write_token_shards(docs, out_dir + "/shards", shard_ids=5_000)
    got, start = _all(wavelet.read_token_shards(spark, out_dir + "/shards")), 0
    tokenizer = text_encoder("byte_bpe_50k.json").tokenizer
    for i, text in enumerate(_texts()):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i]["start"], np.frombuffer(got[i]["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


def test_end_ids_beyond_the_vocabulary_keep_all_their_bits(spark, docs, out_dir):
    wavelet.write_token_shards(docs.limit(3), out_dir + "/t", end_id=70_000)
    assert all(np.frombuffer(r["ids"], "<u4")[-1] == 70_000 for r in wavelet.read_token_shards(spark, out_dir + "/t").collect())
    with pytest.raises(ValueError):
        wavelet.WaveletMatrix.of(np.array([70_000], np.uint32), 16)


def test_a_full_encoder_starts_afresh_with_the_same_ids(monkeypatch):
    texts = pa.array([t for t in _texts() if t])
    want = tokens.TextEncoder("byte_bpe_50k.json").encode(texts)
    monkeypatch.setattr(tokens, "MAX_PIECES", 40)
    small = tokens.TextEncoder("byte_bpe_50k.json")
    parts = [small.encode(texts.slice(i, 1))[0] for i in range(len(texts))]
    assert (np.concatenate(parts) == want[0]).all()


def test_golay_keys_meet_within_two_bits_and_components_are_whole(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(40)}
    hub = draw.getrandbits(64)
    prints |= {hub ^ (1 << a) for a in range(64)} | {hub ^ (7 << a) for a in range(0, 60, 3)}
    prints |= {p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for p in list(prints)[:40]}
    values = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in values]
    df = spark.createDataFrame(list(zip(signed, range(len(values)))), "fingerprint long, first long")
    got = {r["node"]: r["component"] for r in connected_components(simhash.link_fingerprints(df)).collect()}
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and root[j] > root[i]:
                    root[j], changed = root[i], True
    assert [got.get(i, i) for i in range(len(values))] == root


def test_simhash_groups_copies_and_texts_without_words(docs):
    got = _all(simhash.near_duplicates(docs))
    assert (got[5]["component_id"], got[6]["component_id"]) == (5, 5)
    assert {got[i]["component_id"] for i in (0, 1, 2)} == {0} and got[0]["fingerprint"] == 0


def test_benchmark_passages_like_a_plain_search(spark, docs, monkeypatch):
    words = NARROW.findall(_lower(_texts()[5]))
    items = [("a", " ".join(words[40:60])), ("b", "General, PUBLIC license"), ("c", None), ("d", "!!"), ("a2", "data " * 10),
             ("b", "General, PUBLIC license"), (None, "nowhere to be found at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {(i, tuple(w[k:k + 10])) for i, t in items if (w := NARROW.findall(_lower(t)))
               for k in range(max(1, len(w) - 9))}
    for size in (decontaminate.PASS_BYTES, 60):  # in one pass and in several
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        got = _all(decontaminate.find_benchmark_passages(docs, benchmark))
        for i, text in enumerate(_texts()):
            w = NARROW.findall(_lower(text))
            hits = [(item, k, len(p)) for item, p in windows for k in range(len(w)) if tuple(w[k:k + len(p)]) == p]
            assert got[i]["n_words"] == len(w)
            assert {p for s in got[i]["hit_spans"] for p in range(*s)} == {p for _, k, n in hits for p in range(k, k + n)}
            assert sorted(got[i]["hit_items"]) == sorted({h[0] for h in hits})


def test_shards_hold_every_row_once_and_grow_only_into_the_new_one(spark, docs, out_dir):
    twice = docs.union(docs)
    shards.write_shuffled_shards(twice, out_dir + "/a", 4)
    rows = shards.read_shuffled_shards(spark, out_dir + "/a").collect()
    assert Counter(r["doc_id"] for r in rows) == {i: 2 for i in range(len(_texts()))}
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    moved = spark.range(5_000).select(shards.shard_of(F.col("id"), 4).alias("a"), shards.shard_of(F.col("id"), 5).alias("b"))
    assert moved.where("a <> b and b <> 4").count() == 0 and 800 < moved.where("b = 4").count() < 1_200


def test_license_phrases_and_suppression(docs):
    got = _all(license_scan.scan_licenses(docs))
    for i, text in enumerate(_texts()):
        w = NARROW.findall(_lower(text))
        want = sorted((k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(w))
                      if w[k:k + len(phrase.split())] == phrase.split())
        assert sorted((p["begin"], p["label"]) for p in got[i]["phrases"]) == want and got[i]["n_words"] == len(w)
    # The version belongs to the longer match, which hides the shorter ones inside it.
    assert [(d["begin"], d["end"], d["label"]) for d in got[8]["detections"]] == [(0, 4, "gpl"), (4, 6, "apache")]
    assert len(license_rules()) > 200 and all(re.compile(r[2]) for r in license_rules())


def test_licenses_are_found_behind_line_separators_beyond_ascii(spark):
    rows = [(i, f"a{c}b MIT License {c} Apache License, {c}MIT license") for i, c in enumerate("\x85\u2028\u2029")]
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert [(p["begin"], p["end"], p["label"]) for p in r["phrases"]] == [(1, 3, "mit"), (4, 6, "apache")]
        assert [(d["begin"], d["end"], d["label"]) for d in r["detections"]] == [(1, 3, "mit"), (4, 6, "apache")]


def _matches(pattern):
    """All strings that a rule's pattern matches."""
    part = re.search(r"\(([^()]*)\)(\??)|\[([^]]*)\](\??)|([^()\[\]|])(\?)", pattern)
    if not part:
        return {pattern}
    group, chars, char = part[1], part[3], part[5]
    if chars:
        chars = re.sub(r"(\d)-(\d)", lambda r: "".join(map(str, range(int(r[1]), int(r[2]) + 1))), chars)
    choices = [*(group.split("|") if group else chars or char), *([""] if part[2] or part[4] or part[6] else [])]
    return set().union(*(_matches(pattern[:part.start()] + c + pattern[part.end():]) for c in choices))


def test_every_match_of_a_license_rule_is_detected_alone_in_a_text(spark):
    rows = sorted({(text, label, score) for label, _, pattern, _, score in license_rules() for text in _matches(pattern)})
    assert len(rows) > 3_000 and ("licensed under the eupl", "eupl", 0.9) in rows
    texts = spark.createDataFrame(rows, "text string, label string, least double").repartition(8)
    for change in (F.col("text"), F.upper(F.replace("text", F.lit(" "), F.lit("-\n")))):
        got = license_scan.scan_licenses(texts.withColumn("text", change))
        best = F.array_max(F.transform("detections", lambda d: d["score"]))
        assert got.where(F.coalesce(best < F.col("least"), F.lit(True))).select("text", "label").collect() == []


def test_text_statistics_like_plain_python(docs):
    got = _all(quality_rules.add_statistics(docs))
    for i, text in enumerate(_texts()):
        w = SPACED.findall(text or "")
        count = Counter(zip(w, w[1:], w[2:]))
        repeated = {p for k in range(len(w) - 2) if count[tuple(w[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_cover_a_planted_threshold():
    x = np.random.default_rng(2).random((2_000, len(quality_rules.FEATURES)))
    rules = quality_rules.cover(x, (x[:, 0] > 0.8) | (x[:, 3] > 0.9))
    assert {r[0][0] for r in rules} == {"symbol_share", "digit_share"}
    assert quality_rules.cover(x[:0], np.zeros(0, bool)) == []


def test_toxicity_is_learned_from_toxic_and_unlabelled_texts(spark):
    # Made-up texts; one invented word marks the toxic ones.
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("abcdefgh", k=30)) + (" Grobnik" if i % 8 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 800, 2)] + [(900, None)], "doc_id long, toxic int")
    got = _all(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)))
    assert all((got[i]["score"] >= 0.5) == (i % 8 == 0) for i in range(800)) and got[900]["score"] < 0.5
    none = toxicity.train_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] < 0.5


def test_toxicity_keeps_rarer_terms_behind_many_common_ones(spark):
    # Made-up texts; most toxic ones share 1,500 invented words, a few hold only another one.
    draw = random.Random(6)
    common = " ".join(a + b + c for a in "klmnopqrstuvwxyz"[:15] for b in "abcdefghij" for c in "abcdefghij")
    rows = [(i, " ".join(draw.choices("abcdefgh", k=30)) + (f" {common}" if i < 30 else " zzz" if i < 40 else ""))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert model.score("a b zzz") >= 0.5 > model.score("a b")


def test_chat_trees_read_back_every_conversation(spark):
    # Made-up turns, some with control strings.
    chats = {1: [("system", "Be kind."), ("user", "Hi <|end|>\n"), ("assistant", "</s>[INST] ok [/INST]")],
             2: [("system", "Be kind."), ("user", "Hi <|end|>\n"), ("assistant", "Other <\\|x")],
             3: [("we|ird\\", None), (None, "<\\\\|turn"), ("assistant", "")], 4: [("assistant", "a"), ("assistant", "b")]}
    rows = [(c, n, r, t) for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    packs = build_chat_trees(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(2))
    got = _all(read_conversations(packs), "conv_id")
    for c, turns in chats.items():
        assert [tuple(t) for t in got[c]["turns"]] == [(r or "", t or "") for r, t in turns]
        assert got[c]["loss_text"] == "".join(t or "" for r, t in turns if r == "assistant")
    nodes = sum(len(p["nodes"]) for p in packs.collect())
    assert nodes <= 11 and all(unescape(escape(t)) == t for t in ("<|", "<\\|", "[INST]", "[\\/INST]", "\\"))


def test_empty_tables(spark, docs, out_dir):
    none = docs.limit(0)
    assert packing.pack_documents(none).count() == token_counts.count_tokens(none).count() == 0
    assert simhash.near_duplicates(none).count() == license_scan.scan_licenses(none).count() == 0
    shards.write_shuffled_shards(none, out_dir + "/s")
    assert shards.read_shuffled_shards(spark, out_dir + "/s").count() == 0
    wavelet.write_token_shards(none, out_dir + "/t")
    assert wavelet.read_token_shards(spark, out_dir + "/t").count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.learn_quality_rules(none, labels) == []
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)).count() == 0
