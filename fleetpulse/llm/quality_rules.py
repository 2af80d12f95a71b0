"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs reject good tables, code or poetry and pass junk where everything
is short. Here a quantile sketch of every measure is built per language and
source, and a document fails if a measure lies far above what is usual in its
own group. The sketches merge into one per language and one of the whole corpus,
which judge small groups and hold back groups that are mostly junk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import Words, pieces, split_words, window_hashes, window_starts
from fleetpulse.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
REPEAT_WIDTH = 8
#: With so many documents a group sets its limit alone; with fewer, the wider limit has its share in it.
ALONE = 40
#: Measures per document; how far a group's median and lower quartile are taken to be apart at least; and by how much the
#: limit of a source may exceed its language's, and that of a language the corpus's. Word length is a language's own matter.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.005, 0.2, 0.2),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", 0.005, 0.2, 0.2),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.25, 3.0, float("inf")),
    "dup_line_share": ("n_dup_lines / greatest(n_words, 1)", 0.005, 0.1, 0.1),
}


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words within windows of eight that occur twice or more in it."""
    n_texts = len(words.offsets) - 1
    starts = window_starts(words.offsets, REPEAT_WIDTH)
    if not len(starts):
        return np.zeros(n_texts, np.int64)
    scrambled = (words.ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    scrambled ^= scrambled >> np.uint64(29)
    scrambled *= np.uint64(0x94D049BB133111EB)
    owners = words.owners
    keys = window_hashes(scrambled, REPEAT_WIDTH)[starts] + owners[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = starts[times[group] > 1]
    change = np.zeros(len(owners) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WIDTH, -1)
    return np.bincount(owners, np.cumsum(change[:-1]) > 0, n_texts).astype(np.int64)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    owners = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy(zero_copy_only=False))
    flat = lines.flatten()
    worded = pc.not_equal(pc.ascii_trim_whitespace(flat), "").to_numpy(zero_copy_only=False)
    encoded = flat.dictionary_encode()
    width = max(1, len(encoded.dictionary))
    different = np.unique(owners[worded] * width + encoded.indices.to_numpy()[worded]) // width
    return np.bincount(owners[worded], minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def _counts(texts: pa.Array) -> pa.Array:
    parts = []
    for start, stop in pieces(texts):
        piece = texts[start:stop]
        words = split_words(piece)
        lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.ids]
        filled = pc.fill_null(piece, "")
        columns = (words.counts, np.bincount(words.owners, lengths, stop - start),
                   pc.count_substring_regex(filled, r"[#*$%&|<>]").to_numpy(zero_copy_only=False),
                   pc.count_substring_regex(filled, r"\p{Lu}").to_numpy(zero_copy_only=False),
                   duplicate_lines(piece), repeated_words(words))
        parts.append(pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(COUNTS)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.int64()) for c in COUNTS]))


def text_counts(text: str | Column) -> Column:
    """Struct of the counts that the rules use; all 0 for null and empty texts."""
    return F.arrow_udf(_counts, "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")(text)


def _own_limits(sketches: DataFrame, keys: list[str], reach: float, level: str) -> DataFrame:
    """The keys, per measure the limit that each row's sketch sets by itself, and the number of its documents."""
    def limit(name: str, least: float) -> Column:
        median, quartile = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.5, 0.25))
        return median + reach * F.greatest(F.lit(least), median - quartile)

    return sketches.select(*keys, *[limit(name, least).alias(f"{name}_{level}") for name, (_, least, _, _) in MEASURES.items()],
                           F.kll_sketch_get_n_double("symbol_share").alias(f"n_{level}"))


def group_limits(rows: DataFrame, reach: float, sketch_size: int) -> DataFrame:
    """Per group of ``rows``, the largest value of each measure that passes, as ``<measure>_limit``."""
    language = ["_lang", "_no_lang"]
    group = [*language, "_source", "_no_source"]
    # Grouped by a struct, so that the join gets exchanges of its own, which can be split at a hot source.
    sketches = materialize(rows.groupBy(F.struct(*group).alias("_group")).agg(
        *[F.kll_sketch_agg_double(name, F.lit(sketch_size)).alias(name) for name in MEASURES]).select("_group.*", *MEASURES))
    merged = [F.kll_merge_agg_double(name, F.lit(sketch_size)).alias(name) for name in MEASURES]
    languages = _own_limits(sketches.groupBy(*language).agg(*merged), language, reach, "language")
    # With a key, an empty table has no sketch instead of an empty one.
    corpus = _own_limits(sketches.groupBy(F.lit(0).alias("_all")).agg(*merged), [], reach, "corpus")

    def limit(name: str, of_source: float, of_language: float) -> Column:
        wider = F.col(f"{name}_corpus")
        for level, excess in (("language", of_language), ("source", of_source)):
            weight = F.least(F.lit(1.0), F.col(f"n_{level}") / ALONE)
            blended = weight * F.col(f"{name}_{level}") + (1 - weight) * wider
            wider = F.least(blended, wider + excess)
        return wider.alias(f"{name}_limit")

    return (_own_limits(sketches, group, reach, "source").join(languages, language).crossJoin(F.broadcast(corpus))
            .select(*group, *[limit(name, *excess) for name, (_, _, *excess) in MEASURES.items()]))


def apply_rules(documents: DataFrame, reach: float = 6.0, sketch_size: int = 400) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every document.

    ``base_failed`` holds for fewer than 20 words and for texts of which over
    30 in 100 words are repeated. Of the rest, a document is kept unless one of
    ``MEASURES`` exceeds its group's median by more than ``reach`` times the
    distance from the lower quartile to the median; junk moves neither much
    until it is half of the group. A group's limit exceeds that of its language
    by a bounded amount only, so a source full of strong junk does not pass. The
    fewer documents under ``ALONE`` a group has, the closer its limit is to its
    language's, and that to the corpus's. Documents of one language and source form a group;
    null is a value like any other.
    """
    rows = materialize(documents.select("doc_id", "lang", "source", text_counts("text").alias("counts"))
                       .select("doc_id", "lang", "source", "counts.*"))
    rows = rows.withColumns({name: F.expr(formula) for name, (formula, *_) in MEASURES.items()})
    group = [F.coalesce(c, F.lit("")).alias(f"_{c}") for c in ("lang", "source")] + [
        F.col(c).isNull().alias(f"_no_{c}") for c in ("lang", "source")]
    keys = ["_lang", "_source", "_no_lang", "_no_source"]
    rows = rows.select("*", *group)
    usual = F.lit(True)
    for name in MEASURES:
        usual = usual & (F.col(name) <= F.col(f"{name}_limit"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (rows.join(group_limits(rows, reach, sketch_size), keys).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & usual).drop(*keys))
