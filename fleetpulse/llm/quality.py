"""Quality scores from logistic regression over hashed word n-grams.

The features are words, pairs of neighbouring words, and pairs of word shapes
(letter case, digits and punctuation, and whether the second word repeats the
first). Weights are learned with follow-the-regularised-leader updates, whose
absolute penalty keeps rare n-grams at zero.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import training_texts
from fleetpulse.llm.toxicity import sigmoid
from fleetpulse.llm.words import Words, hash_strings, pieces, split_words

#: N-grams are hashed to this many bits; the model has one weight for each.
FEATURE_BITS = 20
#: A text's n-gram shares add up to this, so that steps of the learner have a fitting size.
SCALE = 10.0


def word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Runs of capitals, small letters and digits become A, a and 0: ``Don't!!`` is ``Aa'a!!``."""
    for pattern, mark in ((r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        vocabulary = pc.replace_substring_regex(vocabulary, pattern, mark)
    return vocabulary


def ngram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the feature of each n-gram."""
    spelled = hash_strings(words.vocabulary)[words.ids]
    shaped = hash_strings(word_shapes(words.vocabulary), seed=1)[words.ids]
    owners = words.owners
    together = owners[1:] == owners[:-1]
    odd = np.uint64(0x9E3779B97F4A7C15)
    pairs = ((spelled[:-1] * odd) ^ spelled[1:]) * odd
    same = (spelled[:-1] == spelled[1:]).astype(np.uint64)
    shapes = ((shaped[:-1] * odd) ^ (shaped[1:] + same)) * odd
    hashes = np.concatenate([spelled, pairs[together], shapes[together]])
    return np.concatenate([owners, owners[1:][together], owners[1:][together]]), (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _shares(texts: pa.Array) -> pa.Array:
    features, shares = [], []
    for start, stop in pieces(texts):
        owners, found = ngram_features(split_words(texts[start:stop]))
        keys, times = np.unique((owners << FEATURE_BITS) + found, return_counts=True)
        of = keys >> FEATURE_BITS
        offsets = pa.array(np.searchsorted(of, np.arange(stop - start + 1)), pa.int32())
        totals = np.maximum(1, np.bincount(owners, minlength=stop - start))
        features.append(pa.ListArray.from_arrays(offsets, pa.array(keys & ((1 << FEATURE_BITS) - 1), pa.int32())))
        shares.append(pa.ListArray.from_arrays(offsets, pa.array(SCALE * times / totals[of], pa.float32())))
    if not features:
        return pa.array([], pa.struct([("features", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))
    return pa.StructArray.from_arrays([pa.concat_arrays(features), pa.concat_arrays(shares)], ["features", "shares"])


def fit(features: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, passes: int = 6, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 1e-4, seed: int = 7) -> tuple[float, np.ndarray]:
    """Bias and weights after ``passes`` over the examples, one update for each.

    The learner keeps for every weight the sum of its slopes, corrected for the
    steps taken (``pull``), and of their squares (``power``); the weight is the
    minimiser of everything seen so far, and zero while the pull is below ``l1``.
    """
    random = np.random.default_rng(seed)
    pull, power = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(power[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for i in random.permutation(len(labels)):
            at = np.append(features[i], 1 << FEATURE_BITS)  # the last place is the bias
            x = np.append(shares[i], 1.0)
            now = weights(at)
            slope = (float(sigmoid(now @ x)) - labels[i]) * x
            squares = power[at] + slope ** 2
            pull[at] += slope - (np.sqrt(squares) - np.sqrt(power[at])) / alpha * now
            power[at] = squares
    learned = weights(slice(None))
    return float(learned[-1]), learned[:-1].astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 8_000) -> tuple[float, np.ndarray]:
    """Learn ``labels.quality`` from at most ``max_documents`` documents, whose
    n-gram counts are all that reaches the driver. Without labelled documents
    every score is one half."""
    rows = (training_texts(documents, labels, "quality", max_documents)
            .select("doc_id", "label", F.arrow_udf(_shares, "struct<features: array<int>, shares: array<float>>")("text").alias("x")).select("doc_id", "label", "x.*")
            .toArrow().sort_by("doc_id"))
    return fit([np.asarray(x.values) for x in rows["features"]], [np.asarray(x.values) for x in rows["shares"]],
               rows["label"].to_numpy().astype(float))


def scorer(model: tuple[float, np.ndarray]) -> Callable[[str | Column], Column]:
    """A column function from text to the probability of good quality: the
    sparse dot product of the text's n-gram shares with the weights. Null and
    empty texts have no n-grams and get the bias alone."""
    bias, weights = model

    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start, stop in pieces(texts):
            owners, features = ngram_features(split_words(texts[start:stop]))
            totals = np.maximum(1, np.bincount(owners, minlength=stop - start))
            scores[start:stop] = sigmoid(bias + SCALE * np.bincount(owners, weights[features], stop - start) / totals)
        return pa.array(scores, pa.float64())

    return F.arrow_udf(score, "double")
