"""The stages from raw documents to packed sequences."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, small_dir, scratch):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, kept = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch, f"stage-{i}")
        before = docs
        stage(spark, docs, small_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if i < 4:
            assert docs.columns == columns
            kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] > 0.5 * kept[0]
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {r.doc_id for r in before.select("doc_id").collect()}
    assert before.where(F.col("text").rlike("(token|password) = ")).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copied, other = "one text that is there many times", "quite another text with its own words"
    rows = [(1, copied), (1, copied), (None, copied), (2, copied), (2, other), (None, "no id here at all"), (None, "no id here at all"), (3, "a b c d"), (4, "a b  c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(1, copied), (2, other), (None, "no id here at all")]
    assert sorted(map(tuple, corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()), key=str) == sorted([*kept, (4, "a b  c d")], key=str)
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str) == sorted([*kept, (3, "a b c d")], key=str)


def test_run_on_a_table_with_odd_rows(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir)
    assert rows.count() > 0 and rows.where("offset + length > 2048").count() == 0
