"""The pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, folder).cache()
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    named = kept.where("text is not null")
    assert named.count() == named.select("text").distinct().count()
    cut = corpus_pipeline.cut_repeats(spark, kept, folder)
    assert cut.columns == documents.columns and cut.count() == kept.count()


def test_run(spark, data_dir):
    encoded = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert encoded.columns == ["doc_id", "lang", "source", "piece_ids"]
    assert encoded.count() > 100 and encoded.where("size(piece_ids) = 0").count() == 0


def test_copies_go_by_row(spark):
    """Made-up documents: a clean one shares its id with a copy, and a copy has no id."""
    clean, other, copied = ("".join(f"{w}{i} " for i in range(60)) for w in ("clean", "other", "copied"))
    rows = [(1, copied), (2, copied), (2, clean), (None, copied), (3, other), (3, other), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, copied), (2, clean), (3, other), (None, None)], key=str)


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.mix_sources, corpus_pipeline.encode):
        assert stage(spark, documents, folder).count() > 0
        assert stage(spark, documents.limit(0), folder).collect() == []
