"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, extra string"


def prose(seed, n=120):
    draw = random.Random(seed)
    said = [" ".join("".join(draw.choice("aeilnorst") for _ in range(draw.randrange(2, 9))) for _ in range(9)) for _ in range(n // 9)]
    return ". ".join(x.capitalize() for x in said) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stages"))
    items = [("a", prose(3)[50:250]), (None, "x"), ("b", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_near_copies_go_with_and_without_ids(spark, folder):
    near = lambda i: f"{prose(1)} {'abcdefg'[i]}"
    rows = [(1, near(0)), (2, near(1)), (None, near(2)), (None, near(3)), (1, near(4)), (5, prose(2)), (5, prose(2)), (None, prose(4)), (7, None)]
    docs = spark.createDataFrame([(*r, "s", "x") for r in rows], SCHEMA)
    kept = pipeline.distinct_documents(spark, docs, folder)
    texts = [r["text"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == 4
    assert sum((t or "").startswith(prose(1)) for t in texts) == 1 and {prose(2), prose(4), None} < set(texts)


def test_stages_keep_clean_documents(spark, folder):
    rows = [(i if i % 3 else None, prose(i), f"s{i % 2}", None) for i in range(60)]
    bad = [(100 + i, prose(i + 200).replace(" ", "*** "), "s0", None) for i in range(12)]
    docs = spark.createDataFrame([*rows, *bad, (90, None, None, None), (91, "", "s1", None)], SCHEMA)
    good = pipeline.good_documents(spark, docs, folder)
    texts = {r["text"] for r in good.collect()}
    assert texts == {r[1] for r in rows} and good.columns == docs.columns
    clean = pipeline.clean_documents(spark, good, folder)
    assert {r["text"] for r in clean.collect()} == texts - {prose(3)}
    mixed = pipeline.mixed_documents(spark, clean, folder)
    assert mixed.columns == docs.columns and {r["text"] for r in mixed.collect()} < texts
    assert pipeline.sharded_documents(spark, mixed, folder).count() == mixed.count()


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
