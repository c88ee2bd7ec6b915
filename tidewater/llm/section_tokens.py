"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections apart gives other tokens at their edges than the document
has. So each document is encoded once, every token's character span follows
from the lengths of its bytes, and the spans are joined with the sections'
spans. A token that crosses a boundary is allocated by rule: ``first`` gives it
to the section that holds its first character, ``share`` splits it in
proportion to the characters on either side. Either way the sections of a
partition of the text add up to the document's count.

Null texts count as empty. Without sections of its own a document is divided
into its lines, each with the line end that closes it; an empty text has no
lines. Repeated rows give repeated results. Other columns are ignored.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the pattern's look-ahead, which the encoder's stack has to hold.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")

_encodings: dict[int, tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]] = {}


def encoding(ranks: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's text, one that never splits a text, and the number of bytes of each token."""
    key = hash(ranks)
    if key not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line.strip())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        sizes[list(table.values())] = [len(t) for t in table]
        _encodings.clear()
        split, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (PATTERN, r"(?s:.+)"))
        _encodings[key] = split, whole, sizes
    return _encodings[key]


def encoded(ranks: str, text: str) -> list[int]:
    """Token ids of a text. Long white space is encoded apart, but for the last character before a word, which goes with the word."""
    split, whole, _ = encoding(ranks)
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += split.encode_ordinary(text[at:space.start()]) + whole.encode_ordinary(text[space.start():end])
        at = end
    return ids + split.encode_ordinary(text[at:])


def token_edges(ranks: str, text: str) -> np.ndarray:
    """Character position at which each token starts, and the text's length at the end.

    A token that starts inside a character starts at that character.
    """
    sizes = encoding(ranks)[-1]
    ends = np.cumsum(sizes[np.array(encoded(ranks, text), np.int64)])
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    if text.isascii():
        return np.append(starts, len(text))
    character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    return np.append(character[starts], len(text))


def line_edges(text: str) -> np.ndarray:
    """Start of every line, and the text's length at the end."""
    edges, at = [0], text.find("\n")
    while at >= 0:
        edges.append(at + 1)
        at = text.find("\n", at + 1)
    if edges[-1] != len(text):
        edges.append(len(text))
    return np.array(edges)


def allocated(edges: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens that the rule gives to each section [start, end)."""
    if rule == "first":
        return (np.searchsorted(edges[:-1], ends) - np.searchsorted(edges[:-1], starts)).astype(float)
    # Tokens up to a position: one more for each token passed, in proportion within a token.
    places, counts = np.unique(edges, return_index=True)
    counts = np.append(counts[:-1], len(edges) - 1)
    return np.interp(ends, places, counts) - np.interp(starts, places, counts)


def count_tokens(docs: DataFrame, ranks: str, sections_col: str | None = None, rule: str = "first",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens`` and ``section_tokens``, in the sections' order.

    ``sections_col`` names an array of structs whose first two fields are a
    section's start and end in characters; they may overlap or leave gaps, and
    a null array counts as none given.
    """
    if rule not in ("first", "share"):
        raise ValueError(f"unknown rule: {rule}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file: a few MB at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sections = part.column(2).to_pylist() if sections_col else [None] * len(part)
                totals, counts = [], []
                for text, given in zip(part.column(1).to_pylist(), sections):
                    edges = token_edges(shared.value, text or "")
                    if given is None:
                        lines = line_edges(text or "")
                        starts, ends = lines[:-1], lines[1:]
                    else:
                        starts, ends = np.array([list(s.values())[:2] for s in given], np.int64).reshape(-1, 2).T
                    totals.append(len(edges) - 1)
                    counts.append(allocated(edges, starts, ends, rule))
                bounds = np.concatenate(([0], np.cumsum([len(c) for c in counts]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(counts)))
                yield pa.record_batch([part.column(0), pa.array(totals, pa.int64()), lists], ["id", "n_tokens", "section_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    rows = docs.select(*chosen, *([F.col(sections_col).alias("sections")] if sections_col else []))
    out = rows.mapInArrow(run, f"id {kind}, n_tokens long, section_tokens array<double>")
    return out.withColumnRenamed("id", id_col)
