"""The corpus operators applied to a folder of tables.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``,
``url``), ``embeddings`` (``vec_id``, ``embedding``) and ``benchmark``
(``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (lexical_search, mixing, neighbours, periodic_runs as periodic, quality, quality_rules, repeats,
                            sharding, simhash, subwords, toxicity, url_rules, vector_groups)
from fleetpulse.llm.labelled import held_out
from fleetpulse.session import ship_package

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's piece ids under merge dropout, their number, and whether they decode to its text."""
    encoded = (_table(spark, source_dir, "documents")
               .select("doc_id", subwords.encode_checked("text", subwords.read_model()).alias("encoded")))
    return encoded.select("doc_id", "encoded.piece_ids", F.size("encoded.piece_ids").alias("n_pieces"), "encoded.lossless")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    documents = _table(spark, source_dir, "documents")
    score = toxicity.scorer(toxicity.train(documents, _table(spark, source_dir, "labels")))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix with sources weighed 5, 2, 1 takes from every document."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return (mixing.mix(documents, weights=(5, 2, 1), share=1.5, max_repeat=2)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host and path with the rule that decides on it."""
    pages = (_table(spark, source_dir, "pages")
             .select("page_id", url_rules.url_host("url").alias("host"), url_rules.url_path("url").alias("path")))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return (sharding.shard_documents(documents.withColumn("text_crc32", checksum), shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of good quality."""
    documents = _table(spark, source_dir, "documents")
    score = quality.scorer(quality.train(documents, _table(spark, source_dir, "labels")))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return (quality_rules.apply_rules(_table(spark, source_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of the rest."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents, length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"), width=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, by its words."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), k=10)


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's number of near-copies and group of them."""
    return vector_groups.group_vectors(_table(spark, source_dir, "embeddings"), threshold=0.9)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: how many, the one with most periods, and digests of all and of the rest."""
    ship_package(documents.sparkSession)
    found = documents.select("doc_id", periodic.collapse_runs("text").alias("f")).select("doc_id", "f.runs", "f.collapsed")
    # Lengths and periods are far below 2 ** 26, so different ratios differ as doubles too.
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("strongest", strongest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("strongest.start")).alias("start"),
                    F.col("strongest.length").alias("length"), (-F.col("strongest.period")).alias("period"),
                    F.expr("(1000 * strongest.length) div -strongest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
