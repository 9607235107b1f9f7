"""The ranker on held-out labelled documents and on odd rows."""

import os

from pyspark.sql import functions as F

from clvforge.llm import quality_ranking as qr


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = qr.quality_of_documents(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 500 and len({r.quality for r in rows}) == 2
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) / len(own) > 0.97


def test_odd_rows(spark):
    # Made-up texts: clean prose, shouting, and a word said over and over.
    good = "The house stands by the river and the road leads on to the town."
    bad = "BUY!! NOW!! ### $$$ " * 20
    rows = [(i, good if i % 2 else bad) for i in range(1, 41)] + [(41, None), (42, ""), (43, "go " * 50_000), (None, good), (1, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit("x")).withColumn("score", F.lit(None))
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 41)] + [(None, 1), (41, None)], "doc_id long, quality int")
    found = {(r.doc_id): r for r in qr.score_documents(docs, labels).collect()}
    assert qr.score_documents(docs, labels).count() == len(rows)
    assert all(found[i].predicted == i % 2 for i in range(1, 41)) and found[None].predicted == 1 and not found[None].held_out
    assert found[41].predicted == found[42].predicted == 1 and all(0 <= r.score <= 1 for r in found.values())
    assert {r.score for r in qr.score_documents(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert qr.score_documents(docs.where("doc_id = -1"), labels).count() == 0
