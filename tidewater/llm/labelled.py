"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, most_chars: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``rows`` documents outside the held-out fifth.

    The documents are those whose hashed ids come first, so every run picks the
    same ones. Longer texts than ``most_chars`` are left out, never cut, which
    bounds the sample's size. Rows without a label, text or id teach nothing.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.length("text") <= most_chars)
    # ``known`` has at most ``rows`` rows of two numbers.
    return texts.join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).select("text", "label")
