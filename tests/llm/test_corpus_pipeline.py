"""The corpus pipeline's stages on small tables made up for the test, odd rows included."""

import pytest

import corpus_pipeline as pipeline

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, hit_spans string")


def _left(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_document_of_each_group_stays_and_rows_without_an_id_too(spark):
    text, other = " ".join(WORDS), " ".join(reversed(WORDS))
    rows = [(3, text), (1, text), (1, text), (2, other), (2, "of its own " + " ".join(WORDS[::2])), (None, text), (None, text),
            (None, None)]
    kept = pipeline.drop_near_duplicates(spark, _docs(spark, [(*r, "x") for r in rows]), "")
    assert kept.columns == ["doc_id", "text", "hit_spans"]
    assert _left(kept) == sorted({r for r in rows if r[0] != 3}, key=str)


def test_only_whole_passages_of_the_benchmark_reject_documents(spark, out_dir):
    items = [("a", " ".join(WORDS[:12])), ("b", "the"), ("c", None), ("d", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    rows = [(1, "the cat"), (2, "so " + " ".join(WORDS[1:11]).upper()), (3, " ".join(WORDS[:9])), (4, None), (None, "the")]
    kept = pipeline.drop_benchmark_passages(spark, _docs(spark, [(*r, "x") for r in rows]), out_dir)
    assert _left(kept) == sorted((r for r in rows if r[0] != 2), key=str)


@pytest.mark.parametrize("limit", [0, 40])
def test_all_stages_run_and_pack_what_is_left(spark, data_dir, out_dir, limit):
    root = f"{data_dir}/sf0.001"
    for name in ("documents", "labels", "benchmark"):
        found = spark.read.parquet(f"{root}/{name}.parquet")
        (found.limit(limit) if name == "documents" else found).write.parquet(f"{out_dir}/{name}.parquet")
    packed = pipeline.run(spark, out_dir)
    ids = {r["doc_id"] for r in packed.collect()}
    assert len(ids) <= limit and bool(ids) == bool(limit)
