"""Benchmark passages in documents, found with spaced seeds.

A seed hashes the words at fixed offsets and ignores those between, so a hit
survives a changed word that falls into a gap. Seeds of documents and benchmark
items are joined; around each hit the words are compared place by place, and a
document holds an item if enough of the item's words stand where they should at
one place. Words added or dropped inside the item may move the rest a little;
matches from further apart are never added up.

An item is found if at least half of its words stay in place, and no fewer than
three. In most items some three of these then stand within five words of each
other, so one of the common seeds fits however the changes are spread; items of
6, 7, 8 or 12 words get wider seeds as well. Items of one or two words have to
stand whole.

Null or empty texts hold nothing. Texts are compared whole. A repeated row is reported once, with the
document that it repeats. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import bound, plain_words

#: Offsets of the words that each seed reads, all triples within five words; the words between may differ.
SEEDS = ((0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4))
#: Further seeds that items of some lengths need; documents are searched for them only if there are such items.
FURTHER_SEEDS = {
    1: ((0,),),
    2: ((0, 1),),
    6: tuple((0, i, 5) for i in range(1, 5)),
    7: tuple((0, i, 5) for i in range(1, 5)),
    8: tuple((0, i, last) for last in (5, 6) for i in range(1, last)),
    12: tuple((0, i, 5) for i in range(1, 5)),
}
BROADCAST_SEEDS = 1_000_000
#: Shifts at most so many words apart belong to one place.
NEAR = 3


def _seeds(texts: DataFrame, words: Column, seeds: Iterable[tuple[int, ...]]) -> DataFrame:
    """Hashes (``h``) of each of ``seeds`` from every place (``at``) of ``words``, with the other columns of ``texts``.

    The words after a place are laid beside it, so that hashing needs no lambda, which Spark would interpret.
    """
    kept = [c for c in texts.columns if c not in ("text", "item_words")]
    reach = 1 + max(seed[-1] for seed in seeds)
    beside = F.arrays_zip(*[F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(reach)])
    placed = texts.select(*kept, words.alias("words")).select(*kept, F.posexplode(beside).alias("at", "w"))
    word = [F.col("w").getField(f"w{i}") for i in range(reach)]
    # The offsets, read as one number, keep the hashes of different seeds apart.
    hashes = [F.when(word[seed[-1]].isNotNull(), F.xxhash64(F.lit(int("".join(map(str, seed)))), *[word[i] for i in seed]))
              for seed in seeds]
    return placed.select(*kept, "at", F.explode(F.array(*hashes)).alias("h")).where(F.col("h").isNotNull())


def _best_overlap(words: Column, item: Column, shifts: Column) -> Column:
    """The greatest share of the item's words that stand in ``words`` at one place."""
    def in_place(near: Column) -> Column:
        return F.size(F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda i: F.exists(
            near, lambda d: (d + i >= 0) & (F.get(words, d + i) == F.get(item, i)))))
    # Shifts differ, so in ascending order those near one are among the next few.
    return bound(F.array_sort(shifts), lambda s: F.array_max(F.transform(s, lambda first, k: bound(
        F.filter(F.slice(s, k + 1, F.lit(NEAR + 1)), lambda d: d <= first + NEAR), in_place)))) / F.size(item)


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents and the items they hold: ids and ``overlap``, the share of the item's words in place."""
    items = benchmark.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct()
    hashed = items.withColumn("item_hash", F.xxhash64("item_words"))
    lengths = hashed.select(F.size("item_words").alias("n")).where(F.col("n").isin(list(FURTHER_SEEDS))).distinct().collect()
    further = {row.n: FURTHER_SEEDS[row.n] for row in lengths}
    seeds = _seeds(hashed, F.col("item_words"), SEEDS)
    for n, wanted in further.items():
        seeds = seeds.unionByName(_seeds(hashed.where(F.size("item_words") == n), F.col("item_words"), wanted))
    seeds = seeds.withColumnRenamed("at", "item_at")
    # 32 bytes a seed: at most 32 MB are broadcast, more are joined by a shuffle.
    if seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    hits = _seeds(texts.withColumn("text_hash", F.xxhash64("text")), plain_words(F.col("text")),
                  sorted({*SEEDS, *chain(*further.values())}))
    hits = hits.join(seeds, "h").select("id", "text_hash", "item", "item_hash", (F.col("at") - F.col("item_at")).alias("shift"))
    # One row per document and item, with the few shifts at which they agree.
    found = hits.distinct().groupBy("id", "text_hash", "item", "item_hash").agg(F.collect_set("shift").alias("shifts"))
    # All of a document's candidates in one row, so that its text is split once.
    found = found.join(hashed, ["item", "item_hash"]).groupBy(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.collect_list(F.struct("item", "item_words", "shifts")).alias("found"))
    held = texts.withColumn("text_hash", F.xxhash64("text"))
    pairs = held.join(found, held["id"].eqNullSafe(found["found_id"]) & (held["text_hash"] == found["found_hash"]))
    overlaps = bound(plain_words(F.col("text")), lambda w: F.transform("found", lambda f: F.struct(
        f.getField("item").alias("item"), _best_overlap(w, f.getField("item_words"), f.getField("shifts")).alias("overlap"))))
    pairs = pairs.select("id", F.inline(overlaps))
    pairs = pairs.groupBy("id", "item").agg(F.max("overlap").alias("overlap")).where(F.col("overlap") >= least)
    return pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "overlap")
