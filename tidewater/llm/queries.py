"""Corpus reports: each applies one operator to a folder's tables.

Every function takes the session and the folder with ``documents.parquet`` and
the tables that go with it, and returns one row per document unless it says
otherwise. Long results (ids, texts, spans) are returned as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe, conversation_repair, decontamination, license_spans, near_duplicates, personal_data, quality_network,
    quality_rules, repeated_passages, section_tokens, source_mix, token_alignment, toxicity,
)
from tidewater.llm.labelled import held_out
from tidewater.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from the byte-level network; predicted from 0.3 on."""
    docs = _table(spark, folder, "documents")
    scored = quality_network.score(docs, quality_network.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document and whether the rule cascade keeps it."""
    docs = _table(spark, folder, "documents")
    judged = quality_rules.judged(docs, quality_rules.cascade_order(docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines, from one encoding of the whole text."""
    ranks = bpe.read_definition(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    return section_tokens.count_tokens(_table(spark, folder, "documents"), ranks).select(
        "doc_id", "n_tokens", F.size("section_tokens").cast("long").alias("n_lines"),
        F.col("section_tokens").cast("array<long>").alias("line_tokens"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document from the weighted lexicon; predicted from 0.5 on."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), run_folder(spark, "near-duplicates"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the stated forms' spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_spans(docs, personal_data.learn_patterns(docs, run_folder(spark, "personal-data")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(_count, personal_data.KINDS[:4]), _digest(listed(F.filter("spans", lambda s: s.kind != "other"))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    definition = bpe.read_definition(spark, vocabulary_file(bpe.VOCABULARY))
    coded = bpe.encode_decode(_table(spark, folder, "documents"), definition)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        _digest(F.col("decoded")).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item, with the share of the item held."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, from fixed phrases and from known notices."""
    found = license_spans.scan(_table(spark, folder, "documents"))
    words = F.transform("places", lambda p: p.word)
    phrases = F.array_sort(F.array_distinct(F.transform("places", lambda p: p.label)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                        F.array_join(phrases, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans that every document loses because an earlier one has them, with a digest of the rest."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns``, the cheapest repair and a digest of the repaired turns.

    Takes turns instead of a folder, so that any table of conversations will do.
    """
    folder = run_folder(turns.sparkSession, "conversations")
    conversation_repair.plan_repairs(turns).write.parquet(f"{folder}/plans")
    plans = turns.sparkSession.read.parquet(f"{folder}/plans")
    texts = conversation_repair.digests(conversation_repair.repaired(turns, plans)).withColumnRenamed("conv_id", "id")
    # A conversation whose turns are all deleted has no repaired turns.
    return plans.join(texts, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *plans.columns, F.coalesce("sha256", _digest(F.lit(""))).alias("repaired_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups and links of every document between a byte-level and a piece vocabulary.

    ``n_best`` counts the links whose pair of ids no other pair of the same
    first id exceeds in documents, ``count_sum`` adds up the documents of all links.
    """
    files = [token_alignment.read_bytes(spark, vocabulary_file(f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found, out = token_alignment.align(_table(spark, folder, "documents"), *files), run_folder(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(_digest(F.col("groups"))).alias("groups_sha256")
    found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times",
                 F.monotonically_increasing_id().alias("row")).write.parquet(f"{out}/aligned")
    found = spark.read.parquet(f"{out}/aligned")
    token_alignment.pair_counts(found).write.parquet(f"{out}/counts")
    return token_alignment.rated(found, spark.read.parquet(f"{out}/counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, by its source's target."""
    return source_mix.mix(_table(spark, folder, "documents"), run_folder(spark, "source-mix")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
