"""The corpus pipeline from documents to token ids."""

import corpus_pipeline
from versiontrail.session import materialize


def test_every_stage_acts_and_keeps_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == start.columns
        left.append(docs.count())
        texts.append(docs.where("text LIKE '%[secret]%'").count())
    assert left[0] > left[1] > left[2] >= left[3] == left[4] > left[0] / 2
    assert texts[-2] == 0 < texts[-1]
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert ids.count() == left[-1] and ids.where("n_tokens > 0").count() > 0
