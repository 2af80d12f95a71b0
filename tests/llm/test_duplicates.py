"""Repeated passages and near-duplicates against plain quadratic versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from fleetpulse.llm import repeats, simhash
from fleetpulse.operators.components import components
from fleetpulse.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(6)
    vocabulary = [f"{a}{b}" for a in "ABcdefgé" for b in "lmnopqrstu"]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, base = prose(70), prose(200)
    rows = []
    for i in range(300):
        text = prose(draw.randint(0, 150))
        if i % 3 == 0:  # a common passage at any place, sometimes cut short
            words = passage.split()
            text += "\n" + " ".join(words[draw.randint(0, 25):draw.randint(45, 70)]) + " " + prose(draw.randint(0, 40))
        if i % 10 == 1:
            words = base.split()
            words[draw.randrange(200)] = "changed"
            text = " ".join(words)
        rows.append((i, text, 1))
    rows += [(400 + i, rows[1][1], 2) for i in range(40)] + [(500, None, 3), (501, "", 3), (502, " \n", 3), (503, "a b", 3), (504, "A  b", 3)]
    rows += [(505, "tick tock " * 300, 3), (506, "tock tick " * 40, 3), rows[5], rows[5], (7, rows[0][1], 4), (None, passage, 5), (None, passage, 5)]
    return rows


def test_repeats(spark, rows):
    ship_package(spark)
    firsts: dict = {}
    texts = [(i, WORD.findall(t or "")) for i, t, _ in rows]
    for i, words in texts:
        for s in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[s:s + 50])
            firsts[window] = min(i, firsts.get(window, i))
    expected = []
    for i, words in texts:
        gone = set()
        for s in range(len(words) - 49 if i is not None else 0):
            if firsts[tuple(words[s:s + 50])] < i:
                gone.update(range(s, s + 50))
        expected.append((i or -1, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(e[2] > 0 for e in expected) > 60
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    found = repeats.remove_repeats(documents).collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], r["n_removed"], r["kept"]) for r in found) == sorted(expected)
    assert repeats.remove_repeats(documents.limit(0)).collect() == []


def plain_fingerprint(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def joined(links: list[tuple], nodes: list) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_near_duplicates(spark, rows):
    ship_package(spark)
    prints = {plain_fingerprint(t) for _, t, _ in rows}
    of = joined([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2], sorted(prints))
    smallest: dict = {}
    for i, t, _ in rows:
        group = of[plain_fingerprint(t)]
        smallest[group] = min((x for x in (i, smallest.get(group)) if x is not None), default=None)
    expected = sorted((i or -1, plain_fingerprint(t), smallest[of[plain_fingerprint(t)]]) for i, t, _ in rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(documents).collect()
    assert sorted((r["doc_id"] or -1, r["fingerprint"] % 2 ** 64, r["component_id"]) for r in found) == expected
    chosen = {(r["component_id"], r["doc_id"], r["text_hash"]) for r in found if r["kept"]}
    assert len(chosen) == len({r["component_id"] for r in found}) and all(c == i for c, i, _ in chosen)
    assert simhash.near_duplicates(documents.limit(0)).collect() == []


@pytest.mark.parametrize("few", [32, 2])
def test_links_join_what_is_close(spark, few):
    """Fingerprints in dense groups and chains, compared in pairs or through their variants. Every block choice is needed."""
    draw = np.random.default_rng(8)
    prints = {int(x) for x in draw.integers(-2 ** 63, 2 ** 63 - 1, 60)}
    for start in list(prints)[:20]:
        at = start % 2 ** 64
        for _ in range(12):
            for bit in draw.integers(0, 64, draw.integers(1, 4)):
                at ^= 1 << int(bit)
            prints.add(at - 2 ** 64 if at >> 63 else at)
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2]
    table, masks = spark.createDataFrame([(p,) for p in prints], "fingerprint long"), simhash.block_choices()
    find = lambda chosen: [tuple(r) for r in simhash.close_links(table, chosen, few).select("a", "b").collect()]
    links = find(masks)
    assert {tuple(sorted(link)) for link in links} <= set(close)
    assert joined(links, sorted(prints)) == joined(close, sorted(prints))
    assert len(set(find(masks[:7]))) < len(set(links))


def test_components_of_chains_and_stars(spark):
    draw = random.Random(9)
    names = draw.sample(range(10_000), 600)
    links = list(zip(names[:200], names[1:200])) + [(names[300], n) for n in names[301:500]] + [(5, 5)]
    links = [link if draw.random() < 0.5 else link[::-1] for link in links]
    expected = {n: c for n, c in joined(links, sorted({n for link in links for n in link})).items() if n != c}
    assert dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect())) == expected

