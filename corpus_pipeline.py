"""Turn a table of documents into training data, in five stages.

Each stage takes the documents that the one before it kept. Toxic documents go,
then near-duplicates, then passages that repeat across documents; the rest is
mixed by source and encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import mixing, repeats, simhash, subwords, toxicity
from fleetpulse.session import ship_package, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    ship_package(spark)
    score = toxicity.scorer(toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Rows are told apart by id and text, so a clean document stays if it shares
    its id with a copy, and copies without an id go. Rows that repeat an id and
    text are one document.
    """
    ship_package(spark)
    copies = simhash.near_duplicates(docs, width=3).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    is_copy = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(copies, is_copy, "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has too.
    Documents that lose nothing keep their text as it is."""
    ship_package(spark)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return repeats.remove_repeats(docs, length=50).withColumn("text", text).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    ship_package(spark)
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, max_repeat=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with merge dropout."""
    ship_package(spark)
    return docs.select("doc_id", "lang", "source", subwords.encode("text", subwords.read_model()).alias("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result is written to the
    shared working folder and read again, so a lost executor costs one stage at most."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
