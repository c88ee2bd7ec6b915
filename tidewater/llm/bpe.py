"""Byte-pair encoding and decoding with a published vocabulary.

The vocabulary file is JSON as the ``tokenizers`` library reads it: a lower-case
vocabulary whose symbols are bytes written as printable characters and whose
last symbol of a word carries an end mark. A word is merged with a priority
queue of merge ranks over a doubly linked list of symbols; queue entries that
an earlier merge made stale are skipped. Decoding joins the vocabulary strings
of the ids with a space, as that library does for a file without a decoder.

Null texts count as empty; an empty text has no ids and decodes to an empty
text. Repeated rows give repeated results. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
REMEMBERED_CHUNKS = 400_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordPairEncoder(dict):
    """Encodes texts; as a mapping, holds the ids of lately met chunks as int32 bytes.

    A chunk is text between white space. When ``remembered`` chunks are held
    they become the older generation, from which chunks still in use return.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_CHUNKS) -> None:
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in chain(self.vocabulary.items(), self.special.items())}
        # left id, right id -> rank, merged id; each pair packed into one integer
        self.merges: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.vocabulary[left] << 20 | self.vocabulary[right]] = rank << 20 | self.vocabulary[left + right]
        self.inner = [self.vocabulary[s] for s in _byte_symbols()]
        self.final = [self.vocabulary[s + model["end_of_word_suffix"]] for s in _byte_symbols()]
        self.word = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.remembered, self.older = remembered, {}

    def __missing__(self, chunk: str) -> bytes:
        if (ids := self.older.get(chunk)) is None:
            ids = np.array([i for w in self.word.findall(chunk) for i in self.merged(w)], np.int32).tobytes()
        if len(chunk) <= 64:
            if len(self) >= self.remembered:
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def merged(self, word: str) -> list[int]:
        """Ids of one word: merge the pair of lowest rank, leftmost first, until none is left."""
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.final[data[-1]]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ids.append(-1)  # what follows the last symbol: part of no pair
        queue = [m << 32 | i for i in range(n - 1) if (m := merges.get(ids[i] << 20 | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, merge = entry & 0xFFFFFFFF, entry >> 32
            if ids[i] < 0 or merges.get(ids[i] << 20 | ids[after[i]]) != merge:
                continue  # stale: one of the two symbols has been merged since
            new, gone = merge & 0xFFFFF, after[i]
            ids[i], ids[gone] = new, -1
            after[i] = right = after[gone]
            if right < n:
                before[right] = i
                if (m := merges.get(new << 20 | ids[right])) is not None:
                    heapq.heappush(queue, m << 32 | i)
            if (left := before[i]) >= 0 and (m := merges.get(ids[left] << 20 | new)) is not None:
                heapq.heappush(queue, m << 32 | left)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the strings of special tokens become those tokens."""
        if "<|" not in text:
            return np.frombuffer(self._plain(text), np.int32)
        parts = (np.int32(self.special[p]).tobytes() if p in self.special else self._plain(p) for p in self.specials.split(text))
        return np.frombuffer(b"".join(parts), np.int32)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Characters are lower-cased one by one, so a capital sigma has one form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        for control in "\x1c\x1d\x1e\x1f":  # str.split() takes these as white space, the vocabulary's rule does not
            if control in text:
                return b"".join(map(self.__getitem__, regex.split(r"\p{White_Space}+", text.lower())))
        return b"".join(map(self.__getitem__, text.lower().split()))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


_encoders: dict[int, WordPairEncoder] = {}


def read_definition(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text, read through Spark so that any file system will do."""
    if "://" not in path:
        path = "file://" + os.path.abspath(path)
        with open(path[7:], encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``ids`` and the ``decoded`` text of those ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file: a few MB at most
    key = hash(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordPairEncoder(shared.value)
        encoder = _encoders[key]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, decoded = [], []
                for text in part.column(1).to_pylist():
                    found = encoder.encode(text or "")
                    decoded.append(encoder.decode(found))
                    ids.append(found)
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column(0), lists, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
