"""The corpus pipeline on a small table with nulls, repeated rows and repeated ids."""

from functools import reduce

import corpus_pipeline
from caseworks.llm.storage import stored


def test_all_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir), name)
        sizes.append(docs.count())
        assert docs.columns[:len(columns)] == columns
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] >= sizes[5] > 0
    assert docs.columns == [*columns, "mix_words"]


def test_empty_corpus(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    out = reduce(lambda d, stage: stage[1](spark, d, odd_dir), corpus_pipeline.STAGES, docs)
    assert out.count() == 0
