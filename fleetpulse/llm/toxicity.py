"""Toxicity scores from a factorization machine over hashed terms.

The machine weighs each term of a text and, through short factor vectors, each
pair of terms: an insult next to the mention of a group can count for more than
both do alone. Scoring costs time in proportion to the terms, not to the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import training_texts
from fleetpulse.llm.words import Words, hash_strings, pieces, split_words

#: Terms are hashed to this many bits.
TERM_BITS = 24


def hashed_terms(words: Words) -> np.ndarray:
    """Each vocabulary word's term: its letters in lower case, hashed."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}]+", "")
    return (hash_strings(letters) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def distinct_pairs(owners: np.ndarray, terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different terms, ordered by text."""
    return np.divmod(np.unique(owners * n_terms + terms), n_terms)


def _terms(texts: pa.Array) -> pa.Array:
    parts = []
    for start, stop in pieces(texts):
        words = split_words(texts[start:stop])
        owners, terms = distinct_pairs(words.owners, hashed_terms(words)[words.ids], 1 << TERM_BITS)
        offsets = np.searchsorted(owners, np.arange(stop - start + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms`` holds the known term hashes in order; weights and factors follow it."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, terms: np.ndarray) -> np.ndarray:
        """Places of hashed terms in the model; -1 for terms that it never learned."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def margins(self, owners: np.ndarray, places: np.ndarray, n_texts: int) -> np.ndarray:
        """Log odds of each text from its different terms."""
        total = self.bias + np.bincount(owners, self.weights[places], n_texts)
        for factor in self.factors.T:
            of = factor[places]
            total += (np.bincount(owners, of, n_texts) ** 2 - np.bincount(owners, of * of, n_texts)) / 2
        return total

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        scores = np.empty(len(texts))
        for start, stop in pieces(texts):
            words = split_words(texts[start:stop])
            places = self.known(hashed_terms(words))[words.ids]
            kept = places >= 0
            owners, places = distinct_pairs(words.owners[kept], places[kept], len(self.terms) + 1)
            scores[start:stop] = sigmoid(self.margins(owners, places, stop - start))
        return scores


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def telling_pairs(at: np.ndarray, owners: np.ndarray, labels: np.ndarray, n_terms: int, seen: np.ndarray, toxic: np.ndarray,
                  min_evidence: float, width: int = 512) -> np.ndarray:
    """Whether each term has a partner beside which labels differ from what both terms say alone.

    Two terms without an interaction add up their log odds. The evidence
    against that is the log likelihood ratio of the labels of the texts that
    hold both. Terms in too few toxic texts to reach ``min_evidence`` beside a
    neutral partner are left out. Texts that hold both are counted by
    multiplying blocks of ``width`` terms, so memory stays small.
    """
    found, share = np.zeros(n_terms, bool), np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    base = np.float32(np.log(share / (1 - share)))
    able = np.flatnonzero(toxic >= min_evidence / -np.log(share))
    odds = (np.log((toxic[able] + share) / (seen[able] - toxic[able] + 1 - share)) - base).astype(np.float32)
    place = np.full(n_terms, -1, np.int32)
    place[able] = np.arange(len(able))
    kept = np.flatnonzero(place[at] >= 0)  # most terms are too rare
    kept = kept[np.argsort(place[at[kept]], kind="stable")]
    column, n_toxic = place[at[kept]], int(labels.sum())
    texts = np.argsort(np.argsort(-labels, kind="stable")).astype(np.int32)[owners[kept]]  # toxic texts first

    def block(start: int) -> np.ndarray:
        a, b = np.searchsorted(column, [start, min(start + width, len(able))])
        held = np.zeros((len(labels), min(width, len(able) - start)), np.float32)
        held[texts[a:b], column[a:b] - start] = 1
        return held

    for i in range(0, len(able), width):
        left = block(i)
        for j in range(i, len(able), width):
            right = left if i == j else block(j)
            hits = left[:n_toxic].T @ right[:n_toxic]
            both = hits + left[n_toxic:].T @ right[n_toxic:]
            expected = np.clip(sigmoid(odds[i:i + width, None] + odds[None, j:j + width] + base), 1e-6, 1 - 1e-6)
            rate = np.clip(hits / np.maximum(both, 1), 1e-6, 1 - 1e-6)
            evidence = hits * np.log(rate / expected) + (both - hits) * np.log((1 - rate) / (1 - expected))
            telling = evidence >= min_evidence
            if i == j:
                np.fill_diagonal(telling, False)
            found[able[i:i + width][telling.any(1)]] = True
            found[able[j:j + width][telling.any(0)]] = True
    return found


def telling_terms(texts_terms: list[np.ndarray], labels: np.ndarray, min_texts: int, min_share: float,
                  min_deviation: float, min_evidence: float) -> np.ndarray:
    """Terms worth a weight, in order.

    These are the common ones, in ``min_share`` of the texts or more; rarer
    ones in at least ``min_texts`` texts whose labels are further from the mean
    label than chance explains (``min_deviation`` standard deviations); and
    those that tell something beside another term, however neutral they are
    alone. The rest, mostly names and misspellings, would only let the machine
    learn its examples by heart.
    """
    terms, at, seen = np.unique(np.concatenate([*texts_terms, np.empty(0, np.int32)]).astype(np.int32), return_inverse=True, return_counts=True)
    at, terms = at.astype(np.int32), terms.astype(np.int64)
    owners = np.repeat(np.arange(len(labels), dtype=np.int32), [len(x) for x in texts_terms])
    toxic = np.bincount(at, labels[owners], len(terms))
    share = labels.mean() if len(labels) else 0.5
    deviation = np.abs(toxic - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return terms[(seen >= min_share * len(labels)) | (seen >= min_texts) & (deviation >= min_deviation)
                 | telling_pairs(at, owners, labels, len(terms), seen, toxic, min_evidence)]


def fit(texts_terms: list[np.ndarray], labels: np.ndarray, min_texts: int = 3, min_share: float = 0.1,
        min_deviation: float = 5.0, min_evidence: float = 20.0, rank: int = 4, steps: int = 3000, rate: float = 0.4,
        penalty: float = 5e-4, seed: int = 7) -> FactorizationMachine:
    """Minimise the log loss over the telling terms and their pairs, with
    ``steps`` adaptive gradient steps, each over about 64 texts."""
    random = np.random.default_rng(seed)
    terms = telling_terms(texts_terms, labels, min_texts, min_share, min_deviation, min_evidence)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(terms, 0.0, np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), rank)))
    places = [p[p >= 0] for p in map(model.known, texts_terms)]
    bias, bias_power, power, factor_power = float(np.log(share / (1 - share))), 1.0, np.full(len(terms), 1.0), np.full((len(terms), rank), 1.0)
    batches = max(1, len(labels) // 64)
    for _ in range(-(-steps // batches) if len(terms) else 0):
        for batch in np.array_split(random.permutation(len(labels)), batches):
            owners = np.repeat(np.arange(len(batch)), [len(places[i]) for i in batch])
            at = np.concatenate([places[i] for i in batch])
            margins = FactorizationMachine(terms, bias, model.weights, model.factors).margins(owners, at, len(batch))
            error = sigmoid(margins) - labels[batch]
            used, inverse = np.unique(at, return_inverse=True)
            slope = np.bincount(inverse, error[owners], len(used)) + penalty * len(batch) * model.weights[used]
            power[used] += slope ** 2
            steps = np.empty((len(used), rank))
            for f in range(rank):
                of = model.factors[at, f]
                sums = np.bincount(owners, of, len(batch))
                steps[:, f] = np.bincount(inverse, error[owners] * (sums[owners] - of), len(used))
            steps += penalty * len(batch) * model.factors[used]
            factor_power[used] += steps ** 2
            model.weights[used] -= rate * slope / np.sqrt(power[used])
            model.factors[used] -= rate / 4 * steps / np.sqrt(factor_power[used])
            bias_power += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_power)
    return FactorizationMachine(terms, bias, model.weights, model.factors)


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> FactorizationMachine:
    """Learn ``labels.toxic`` from at most ``max_documents`` documents.

    Spark finds the documents and hashes their terms; only those hashes reach
    the driver, which holds at most ``max_documents`` short arrays. Without
    labelled documents every score is one half.
    """
    rows = (training_texts(documents, labels, "toxic", max_documents)
            .select("doc_id", "label", F.arrow_udf(_terms, "array<int>")("text").alias("terms")).toArrow().sort_by("doc_id"))
    return fit([np.asarray(x.values) for x in rows["terms"]], rows["label"].to_numpy().astype(float))


def scorer(model: FactorizationMachine) -> Callable[[str | Column], Column]:
    """A column function from text to the probability that it is toxic.

    Null and empty texts get the score of a text without known terms.
    """
    return F.arrow_udf(lambda texts: pa.array(model.score(texts), pa.float64()), "double")
