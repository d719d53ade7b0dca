"""The stages of the corpus pipeline, each on what the one before kept."""

import corpus_pipeline
from fitloom.llm.near_duplicates import near_duplicate_groups
from tests.conftest import data_dir


def test_stages(spark, tmp_path):
    base = data_dir("sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    first = docs
    counts = [docs.count()]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == first.columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.6 * counts[0]
    groups = near_duplicate_groups(spark.read.parquet(f"{tmp_path}/1"))
    assert counts[3] == groups.select("component_id").distinct().count()
    packed = corpus_pipeline.pack_sequences(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_pages_of_boilerplate(spark):
    # Made-up pages that consist mostly of lines which others have too.
    notice, menu = "All rights reserved by the owners of this site", "Read more about us and our many partners"
    texts = [notice, menu, f"{menu}\n{notice}\nOpen on Monday", f"{notice}\n{menu}\nClosed for now"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_boilerplate(spark, docs, "").collect()}
    assert got == {i: (t, len(t)) for i, t in enumerate([notice, menu, "Open on Monday", "Closed for now"])}


def test_odd_documents(spark):
    base = data_dir("odd")
    assert corpus_pipeline.run(spark, base).count() > 0
