"""Toxicity from a weighted lexicon matched in one pass over folded text.

Folding lower-cases a text and undoes common disguises: letters of other
scripts that look Latin, and digits or signs written for letters. The lexicon's
entries are words and word beginnings with the log odds at which they mark
toxic text, learned from a bounded sample of labelled documents. An Aho-Corasick
automaton finds all of them at once; a hit inside an exception phrase does not
count. The summed weights, as such and relative to the length, give the score.

Null texts count as empty; a text without hits gets the lowest score its length
allows. Texts are matched whole. Repeated rows give repeated results. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.labelled import training_texts

#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "circus clown", "class clown", "idiot proof")

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = ("авеκкмнорстухѕіјԁһɡαινοτυ",
               "abekkmhopctyxsijdhgaivotu")
#: Digits and signs written for letters.
_SUBSTITUTES = ("0134578@$", "oieastbas")


class _Folding(dict):
    """Translation by code point; whatever is no letter becomes a space."""

    def __missing__(self, code: int) -> str | int:
        self[code] = out = code if chr(code).isalpha() else " "
        return out


_FOLD = _Folding({ord(a): b for a, b in zip(*_LOOKALIKES)} | {ord(a): b for a, b in zip(*_SUBSTITUTES)}
                 | {ord("'"): None, 0x200B: None, 0x200D: None, 0xAD: None}
                 | {0xFF41 + i: chr(97 + i) for i in range(26)})


def folded(text: str) -> str:
    """The text's words as plain letters, each between single or more spaces."""
    return " " + text.lower().translate(_FOLD) + " "


def _beginnings(word: str) -> Iterable[str]:
    yield f" {word} "
    for size in range(4, min(len(word), 9)):
        yield " " + word[:size]


@dataclass
class Lexicon:
    """Weights by entry, exception phrases, and the score's intercept and two slopes."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.0, 1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Log of the summed weights, and of that sum per hundred words."""
    plain = folded(text)
    hits, harmless = [], []
    if len(automaton):
        for end, (size, weight) in automaton.iter(plain):
            (hits if weight else harmless).append((end - size + 1, end, weight))
    # Phrases end in order, so a hit is harmless if a phrase starts before and ends after it.
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in harmless)) if harmless else sum(h[2] for h in hits)
    return math.log1p(total), math.log1p(100 * total / (20 + len(plain.split())))


def probabilities(scale: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] + x @ scale[1:], -30, 30)))


def _calibrated(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's steps."""
    one = np.column_stack([np.ones(len(x)), x])
    scale = np.zeros(one.shape[1])
    for _ in range(30):
        p = probabilities(scale, x)
        slope = one.T @ (p - y) + 0.1 * scale
        bend = (one * (p * (1 - p))[:, None]).T @ one + 0.1 * np.eye(len(scale))
        scale = scale - np.clip(np.linalg.solve(bend, slope), -3, 3)
    return scale


def fit(docs: DataFrame, labels: DataFrame, rows: int = 8_000, most_chars: int = 20_000, entries: int = 3_000) -> Lexicon:
    """Learn the lexicon and the score's scale from at most ``rows`` labelled texts.

    Two thirds of the sample give the entries (at most ``entries``, those seen
    in most toxic texts first), the last third sets the scale.
    """
    sample = training_texts(docs, labels, "toxic", rows, most_chars).persist()
    third = F.pmod(F.xxhash64("text"), F.lit(3)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [Counter(), Counter()]
            for text, label in zip(batch.text, batch.label):
                seen[label].update({e for w in set(folded(text).split()) if len(w) > 2 for e in _beginnings(w)})
            keys = list(seen[0] | seen[1])
            yield pd.DataFrame({"entry": keys, "clean": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    sizes = sample.where(~third).agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).first()
    n_clean, n_toxic = (sizes.clean or 0) + 1.0, (sizes.toxic or 0) + 1.0
    odds = F.log((F.col("toxic") + 0.3) / n_toxic) - F.log((F.col("clean") + 0.3) / n_clean)
    counts = sample.where(~third).mapInPandas(count, "entry string, clean long, toxic long")
    table = (counts.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where("toxic >= 4").withColumn("weight", odds).where("weight >= 2.5")
             .orderBy(F.desc("toxic"), "entry").limit(entries).collect())
    weights: dict[str, float] = {}
    for row in sorted(table, key=lambda r: (len(r.entry), r.entry)):
        # A longer entry adds nothing where a beginning of it weighs as much.
        if not any(weights.get(row.entry[:n], 0) >= row.weight - 0.7 for n in range(4, len(row.entry))):
            weights[row.entry] = float(row.weight)
    lexicon = Lexicon(weights)
    rest = sample.where(third).toPandas()
    sample.unpersist()
    if rest.label.nunique() == 2:
        automaton = lexicon.automaton()
        lexicon.scale = _calibrated(np.array([features(automaton, t) for t in rest.text]), rest.label.to_numpy(float))
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``score``, from 0 (harmless) to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [features(automaton, text or "") for at in range(0, len(batch), 256)
                     for text in batch.column(1).slice(at, 256).to_pylist()]
            p = probabilities(lexicon.scale, np.array(found, float).reshape(-1, 2))
            yield pa.record_batch([batch.column(0), pa.array(p)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
