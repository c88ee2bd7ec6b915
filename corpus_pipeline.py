"""A training corpus from raw documents: stages that filter, mask and encode.

Each stage takes the session, the documents left by the stage before and the
folder with the raw tables, and returns documents with the same columns; the
last returns their token ids. ``run`` applies the stages in order and keeps
each result as a table, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, near_duplicates, personal_data, quality_network
from tidewater.llm.queries import vocabulary_file
from tidewater.session import run_folder

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below LEAST_QUALITY."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality_network.score(docs, quality_network.fit(docs, labels)).where(F.col("score") < LEAST_QUALITY)
    return docs.join(scored.select("doc_id").distinct(), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = near_duplicates.near_duplicates(docs, run_folder(spark, "near-duplicates"))
    return docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew."""
    patterns = personal_data.learn_patterns(docs, run_folder(spark, "personal-data"))
    return personal_data.masked(docs, patterns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_decode(docs, bpe.read_definition(spark, vocabulary_file(bpe.VOCABULARY)))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus from the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
