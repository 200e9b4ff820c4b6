import os

import pytest

import corpus_pipeline
from wasteflow.llm import quality
from wasteflow.llm.queries import clean_documents, ratings


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_stage_takes_what_the_one_before_kept(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, root))
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after and (name == "mix" or after <= before)
        before = after
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_only_near_copies_go_whatever_their_ids(spark, table):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(9, text("a")), (3, text("a") + " end"), (5, text("b")), (5, text("c")), (5, text("c")), (None, text("d")), (None, text("d") + " end"),
            (None, text("b")), (None, text("e")), (8, None)]
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_alike(spark, table(rows, "doc_id long, text string"), "").collect()]
    assert len([r for r in got if r in (rows[5], rows[6])]) == 1
    assert sorted((r for r in got if r not in (rows[5], rows[6])), key=str) == sorted([rows[1], rows[2], rows[3], rows[8], rows[9]], key=str)


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    rated = ratings(spark.read.parquet(os.path.join(root, "labels.parquet"))).dropna()
    model = quality.train(docs, rated.filter("pmod(xxhash64(doc_id), 10) < 7"))
    held = quality.graded(docs.join(rated.filter("pmod(xxhash64(doc_id), 10) >= 7"), "doc_id"), model).collect()
    share = lambda grades, good: sum((r.top_chance >= 0.75 * quality.spotless_chance(model)) == good for r in held if r.grade in grades) / sum(r.grade in grades for r in held)
    assert share([2], True) >= 0.97 and share([0], False) >= 0.95 and share([1], False) >= 0.6


def test_without_ratings_all_documents_stay(spark, table, tmp_path):
    docs = table([(1, None), (2, "a"), (None, "b")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert clean_documents(spark, str(tmp_path)).count() == 3
