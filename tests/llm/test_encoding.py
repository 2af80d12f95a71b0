"""Encoding: equal to the model's own without dropout, lossless and varied with it."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleetpulse.llm import subwords
from fleetpulse.session import ship_package

TEXTS = ["The quick brown fox, again and again.", "", " ", "  a  b ", "日本語 テキスト\n\té ß 🎉🎉", "a" * 300, "</s> <unk> <0x41>",
         "the quick brown" * 40, "x\x00y\r\n"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return subwords.read_model()


def test_without_dropout_the_ids_are_the_models(model):
    ids, counts = subwords.Subwords(model).encode(TEXTS, 0.0, 1)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(TEXTS)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_merging_many_segments_equals_the_agenda(model):
    words = subwords.Subwords(model)
    for text in (" thereof", " internationalization", "     x", " 12345"):
        letters = words.characters[[ord(c) for c in text]]
        for key in range(40):
            together, _ = words.merge_all(letters, np.array([len(letters)]), np.array([key], np.uint64), 0.3)
            assert together.tolist() == words.agenda(letters.tolist(), key, 0.3)


def test_dropout_varies_pieces_and_decodes_to_the_text(spark, model):
    ship_package(spark)
    texts = [*TEXTS, None, "a space mark ▁ ▁▁ inside", "word " * 50]
    rows = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            .withColumn("ids", subwords.encode("text", model, dropout=0.3))
            .withColumn("again", subwords.encode("text", model, dropout=0.3))
            .withColumn("decoded", subwords.decode("ids", model)).orderBy("doc_id").collect())
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert all(r["ids"] == r["again"] for r in rows)
    plain = sentencepiece.SentencePieceProcessor(model_proto=model).encode("word " * 50)
    assert len(rows[-1]["ids"]) > len(plain)


def test_empty_table(spark, model):
    ship_package(spark)
    empty = spark.createDataFrame([], "text string")
    assert empty.select(subwords.decode(subwords.encode(F.col("text"), model), model)).collect() == []


def test_each_occurrence_draws_anew(model, monkeypatch):
    """A frequent word has many segmentations, and sharing results changes none of them."""
    words, texts = subwords.Subwords(model), [f"{i}" + " internationalization" * 200 for i in range(20)] + TEXTS
    ids, counts = words.encode(texts, 0.1, 1)
    found = []
    for piece in (words.bytes[i] for i in ids[:counts[:20].sum()]):
        if piece.startswith(b" "):
            found.append([])
        found[-1].append(piece)
    assert len(set(map(tuple, found))) > 50
    monkeypatch.setattr(words, "_skips_any", lambda applied, n_segments, at, keys, dropout: np.ones(len(at), bool))
    alone, _ = words.encode(texts, 0.1, 1)
    assert ids.tolist() == alone.tolist()


def test_checked_encoding_is_the_same_and_encodes_once(spark, model):
    ship_package(spark)
    texts = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    checked = texts.select("text", subwords.encode_checked("text", model, dropout=0.3).alias("c")).select("text", "c.piece_ids", "c.lossless")
    assert checked._jdf.queryExecution().executedPlan().toString().count("of(text") == 1
    plain = texts.select("text", subwords.encode("text", model, dropout=0.3).alias("ids")).collect()
    rows = checked.collect()
    assert [(r["text"], r["piece_ids"]) for r in rows] == [tuple(r) for r in plain] and all(r["lossless"] for r in rows)


def test_one_merge_is_skipped_alike_alone_and_among_many(model):
    words, draw = subwords.Subwords(model), np.random.default_rng(3)
    merged, starts, keys = draw.integers(0, 32_000, 500), draw.integers(0, 10 ** 6, 500), draw.integers(0, 2 ** 63, 500).astype(np.uint64) * np.uint64(2)
    together = words.skipped(merged, starts, keys, 0.3)
    assert together.tolist() == [words.skips(int(m), int(s), int(k), 0.3) for m, s, k in zip(merged, starts, keys)]
    assert 0.2 < together.mean() < 0.4


def test_memory_does_not_follow_the_size_of_a_batch(model):
    """2.3 MB of words made up for this test."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(20000)]
    texts = pa.array([" ".join(draw.choices(words, k=200)) for _ in range(1800)])
    subwords._loaded(model)
    tracemalloc.start()
    try:
        assert sum(len(counts) for _, _, counts in subwords._encoded(texts, model, 0.1, 17)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
