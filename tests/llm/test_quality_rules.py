"""Quality rules: counts against plain loops, and thresholds that follow the group."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetpulse.llm import quality_rules
from fleetpulse.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words, lines, earlier, duplicates = WORD.findall(text), text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            duplicates += line in earlier
            earlier.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_counts_and_verdicts(spark):
    ship_package(spark)
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    rows = [(i, prose(draw.randint(15, 200)), "en", "web") for i in range(200)]
    rows += [(1000 + i, prose(60).replace(" ", " | "), "en", "tables") for i in range(50)]  # usual in its own source
    rows += [(2000, prose(60).replace(" ", "$$$ "), "en", "web"), (2001, None, None, None), (2002, "", "en", None),
             (2003, "one two three four five six seven eight " * 9, "en", "web"), (2004, "same line\nsame line\n\n \nsame line", "en", "web"),
             (2005, prose(20) + "\x1c\x85\u00a0x" + prose(9), "", "web"), (2006, prose(30_000), "en", "web"), (3, rows[3][1], "en", "web")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = quality_rules.apply_rules(documents).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert not kept[2000] and not kept[2003] and not kept[2001]
    assert all(kept[i] for i in range(1000, 1050))
    assert quality_rules.apply_rules(documents.limit(0)).collect() == []


def test_junk_does_not_set_its_own_limit(spark):
    """Made-up sources: a third of one is copies of a junk page, one is nothing else, and one has a single document."""
    ship_package(spark)
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcde", k=draw.randint(2, 8))) for _ in range(300)]
    prose = lambda: " ".join(draw.choices(vocabulary, k=80))
    junk = prose().replace(" ", "$$$ ")
    rows = [(i, prose(), "en", "hot") for i in range(200)] + [(1000 + i, junk, "en", "hot") for i in range(100)]
    rows += [(2000 + i, junk, "en", "junk only") for i in range(30)] + [(3000, junk, "en", "single"), (3001, junk, "xx", "single")]
    rows += [(4000, prose(), "en", "another"), (4001, prose(), "xx", "another")]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == {*range(200), 4000, 4001}
