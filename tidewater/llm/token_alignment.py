"""Aligning the tokens of two tokenizers on the bytes that they share.

One tokenizer is a byte-level vocabulary, the other a piece vocabulary with byte
fallback that puts a space before every text. Places where both end a token cut
a text into groups: the smallest stretches that both encode on their own. They
are found by divide and conquer: a common end near the middle is located by
bisecting the other side's ends, then both halves are searched; a stretch
without a common end is a group.

Neither vocabulary has a token that runs from a word into the space or line end
after it, so words are encoded and aligned one by one, each distinct one once
while it is remembered. A vocabulary that breaks this rule is given whole texts.

Null and empty texts have no tokens, nor has a text that either side does not
give back byte by byte. Repeated rows count as documents of their own. An empty
table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_WORDS, LONGEST_REMEMBERED = 300_000, 64
MOST_SENT_PAIRS = 2_000_000

# A word with the white space before it. Only a space or line end starts a new one.
_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")


class Aligned(NamedTuple):
    """Tokens of a text on both sides, its groups as text and its links as packed pairs of ids."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def common_groups(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Ends of the groups, as numbers of tokens on both sides, from the ends of all tokens.

    The last ends are equal.
    """
    if len(a) == 1 or len(b) == 1:
        return [(len(a), len(b))]
    found, open_ = [], [(0, len(a) - 1, 0, len(b) - 1)]
    while open_:
        a0, a1, b0, b1 = open_.pop()  # the last tokens, a1 and b1, end together
        middle = (a0 + a1 - 1) // 2
        for step in range(a1 - a0 if b0 < b1 else 0):
            i = middle + (step + 1) // 2 * (1 if step % 2 else -1)
            j = bisect_left(b, a[i], b0, b1)
            if b[j] == a[i]:
                open_ += (i + 1, a1, j + 1, b1), (a0, i, b0, j)
                break
        else:
            found.append((a1 + 1, b1 + 1))
    return found


def overlaps(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of all pairs of tokens whose bytes overlap, from the ends of all tokens."""
    found, j = [], 0
    for i, end in enumerate(a):
        found.append((i, j))
        while b[j] < end:
            j += 1
            found.append((i, j))
        j += b[j] == end
    return found


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        self.bytes_tokenizer = Tokenizer.from_str(byte_definition)
        self.bytes_tokenizer.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # Such a vocabulary writes every byte as one character and gives all of them back.
        lengths = {i: len(t) for t, i in self.bytes_tokenizer.get_vocab(with_added_tokens=False).items()}
        self.a_length = [lengths.get(i, 0) for i in range(max(lengths) + 1)]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.by_word = not any(re.search(r"[^\s▁][▁\n]", p) for p in names)
        self.remembered = lru_cache(REMEMBERED_WORDS)(self.word)

    def word(self, text: str) -> Aligned | None:
        """A word with the white space before it, or a whole text with a space before it."""
        a = self.bytes_tokenizer.encode(text, add_special_tokens=False).ids
        # The piece side puts a space before whatever it is given, unless that is nothing.
        b = self.pieces.encode(text[1:]) if text[0] == " " and len(text) > 1 else self.pieces.encode("x" + text)[1:]
        raw, b_bytes = text.encode(), [self.b_bytes[i] for i in b]
        a_ends, b_ends = list(accumulate([self.a_length[i] for i in a])), list(accumulate(map(len, b_bytes)))
        if b"".join(b_bytes) != raw or a_ends[-1] != len(raw):
            return None
        groups, i, j = [], 0, 0
        for k, l in common_groups(a_ends, b_ends):
            groups.append(f"{a[i]}|{b[j]}" if k - i == l - j == 1 else f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:l]))}")
            i, j = k, l
        links = array("q", [a[i] << 32 | b[j] for i, j in overlaps(a_ends, b_ends)])
        return Aligned(len(a), len(b), len(groups), ";".join(groups), links.tobytes())

    def text(self, text: str | None) -> Aligned:
        """Alignment of a space and the text."""
        if not text:
            return Aligned(0, 0, 0, "", b"")
        words = _WORD.findall(" " + text) if self.by_word else [" " + text]
        found = [self.remembered(w) if len(w) <= LONGEST_REMEMBERED else self.word(w) for w in words]
        if None in found:
            return Aligned(0, 0, 0, "", b"")
        n_a, n_b, n_groups, groups, links = zip(*found)
        return Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))


_aligners: dict[int, Aligner] = {}


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, read through Spark where the path names a file system."""
    if "://" not in path:
        with open(os.path.abspath(path), "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def align(docs: DataFrame, byte_definition: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times``.

    ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the
    distinct pairs of linked ids, the first in the upper 32 bits, and ``times``
    says how often each is linked.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_definition, piece_model))  # two vocabulary files: a few MB
    key = hash((byte_definition, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _aligners.clear()
            _aligners[key] = Aligner(shared.value[0].decode(), shared.value[1])
        aligner = _aligners[key]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, counts, groups, pairs, times = zip(*rows)
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            return pa.record_batch(
                [pa.array(ids, kind), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(ends, np.concatenate(pairs)), pa.ListArray.from_arrays(ends, np.concatenate(times))],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

        for batch in batches:
            kind, rows, held = batch.column(0).type, [], 0
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = aligner.text(text.as_py())
                pairs, times = np.unique(np.frombuffer(found.links, np.int64), return_counts=True)
                rows.append((i, (*found[:3], len(found.links) // 8), found.groups, pairs, times.astype(np.int32)))
                held += len(found.groups)
                if held > 8_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                "pairs array<long>, times array<int>").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per pair of linked ids: ``docs`` that hold it, and whether no pair of its first id is in more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    # A token has at most as many partners as the other vocabulary has tokens.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(same_a))


def rated(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to aligned documents, told apart by ``row``: ``n_best`` links whose pair is best, and ``count_sum`` over all links."""
    if counts.limit(MOST_SENT_PAIRS + 1).count() <= MOST_SENT_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").withColumns({c: F.coalesce(c, none) for c in ("n_best", "count_sum")})
