"""Classifiers: accuracy on documents that they did not learn from, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import quality, toxicity
from fleetpulse.llm.labelled import held_out
from fleetpulse.llm.words import split_words
from fleetpulse.session import ship_package


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: toxic ones hold an insult, poor ones are shouted."""
    ship_package(spark)
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(4000)]
    documents, labels = [], []
    for i in range(1200):
        text = draw.choices(words, k=draw.randint(20, 120))
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        if toxic:
            text[draw.randrange(len(text))] = draw.choice(["Blockhead,", "nitwit", "DOLT!"])
        if not good:
            text = [w.upper() + "!!" for w in text]
        documents.append((i, " ".join(text), "spare"))
        labels.append((i, good, toxic))
    documents += [(None, None, None), (5000, "", "x"), (5001, "nitwit " * 30_000, "x"), (3, documents[3][1], "spare")]
    labels += [(None, 1, 1), (7, None, None), (3, 1, 0)]
    return (spark.createDataFrame(documents, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("module, label, threshold", [(toxicity, "toxic", 0.5), (quality, "quality", 0.3)])
def test_held_out_accuracy(tables, module, label, threshold):
    documents, labels = tables
    score = module.scorer(module.train(documents, labels))
    rows = (documents.where(held_out(F.col("doc_id"))).select("doc_id", score("text").alias("value"))
            .join(labels.where(F.col(label).isNotNull()), "doc_id").collect())
    right = sum((r["value"] >= threshold) == bool(r[label]) for r in rows)
    assert len(rows) > 150 and right / len(rows) > 0.95


@pytest.mark.parametrize("module", [toxicity, quality])
def test_every_row_has_a_score(tables, module):
    documents, labels = tables
    score = module.scorer(module.train(documents, labels))
    values = [r[0] for r in documents.select(score("text")).collect()]
    assert len(values) == documents.count() and all(0 <= v <= 1 for v in values)
    assert documents.limit(0).select(score("text")).collect() == []


@pytest.mark.parametrize("module", [toxicity, quality])
def test_without_labels_scores_are_one_half(tables, module):
    documents, labels = tables
    score = module.scorer(module.train(documents, labels.limit(0)))
    assert {r[0] for r in documents.limit(5).select(score("text")).collect()} == {0.5}


def test_pairs_of_terms_count():
    """An insult (1) is toxic only next to a group's mention (2), which cancels it elsewhere: no sum of weights says so."""
    draw = np.random.default_rng(5)
    has = draw.random((3000, 2)) < 0.5
    texts = [np.r_[np.flatnonzero(h) + 1, draw.choice(np.arange(10, 40), 5, replace=False)] for h in has]
    labels = (has[:, 0] == has[:, 1]).astype(float)
    model = toxicity.fit(texts[:2000], labels[:2000])
    places = [model.known(t) for t in texts[2000:]]
    margins = model.margins(np.repeat(np.arange(1000), [len(p) for p in places]), np.concatenate(places), 1000)
    assert ((margins > 0) == labels[2000:]).mean() > 0.95


def test_rare_terms_that_are_neutral_alone_count_in_pairs():
    """Two mentions (1, 2) and two ambiguous words (3, 4), each in under 5% of the texts, are toxic only as 1 with 3 and 2
    with 4. Each is in toxic texts as often as any word, since an insult (5) makes other texts toxic."""
    draw = np.random.default_rng(5)
    texts, labels, paired = [], [], []
    for kind in draw.choice(4, 9000, p=[0.06, 0.06, 0.3, 0.58]):
        mention, word = draw.integers(1, 3), draw.integers(3, 5)
        terms = ([mention, word], [draw.integers(1, 5)], [5], [])[kind]
        texts.append(np.unique(np.r_[terms, 10 + (draw.pareto(0.7, 20) * 5).astype(int) % 3000]).astype(np.int64))
        labels.append(float(kind == 2 or kind == 0 and word - mention == 2))
        paired.append(kind < 2)
    labels, paired = np.array(labels), np.array(paired)[6000:]
    for term in range(1, 5):
        has = np.array([term in t for t in texts])
        assert has.mean() < 0.05 and abs(labels[has].mean() - labels.mean()) < 0.1
    model = toxicity.fit(texts[:6000], labels[:6000])
    places = [p[p >= 0] for p in map(model.known, texts[6000:])]
    margins = model.margins(np.repeat(np.arange(3000), [len(p) for p in places]), np.concatenate(places), 3000)
    assert ((margins > 0) == labels[6000:])[paired].mean() > 0.95


def test_machine_adds_up_all_pairs():
    """Margins equal the bias, the weights and the product of every pair's factors."""
    draw = np.random.default_rng(4)
    machine = toxicity.FactorizationMachine(np.arange(30), 0.3, draw.normal(size=30), draw.normal(size=(30, 4)))
    texts = [draw.choice(30, n, replace=False) for n in (0, 1, 2, 9, 30)]
    found = machine.margins(np.repeat(np.arange(5), [len(t) for t in texts]), np.concatenate(texts), 5)
    for margin, terms in zip(found, texts):
        pairs = sum(machine.factors[a] @ machine.factors[b] for i, a in enumerate(terms) for b in terms[i + 1:])
        assert np.isclose(margin, 0.3 + machine.weights[terms].sum() + pairs)


def test_quality_is_a_dot_product(spark):
    """Scores of many texts equal the plain product of each text's n-gram shares with the weights."""
    ship_package(spark)
    weights = np.random.default_rng(5).normal(size=1 << quality.FEATURE_BITS).astype(np.float32)
    texts = ["one two two Three 4!", "", None, "again and again and again", "x"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in table.select("text", quality.scorer((0.1, weights))("text").alias("score")).collect():
        _, features = quality.ngram_features(split_words(pa.array([row["text"]], pa.string())))
        product = sum(quality.SCALE / len(features) * float(weights[f]) for f in features)
        assert np.isclose(row["score"], 1 / (1 + np.exp(-0.1 - product)))
