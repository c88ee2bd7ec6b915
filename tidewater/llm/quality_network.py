"""Document quality from a byte-level convolutional network.

Filters of 16 bytes move over a whole document in steps of 8, so that chunks
overlap. Each byte enters as a learned vector and one flag that tells whether
the four bytes from here on stood within the last 24 bytes already, which lets
filters see repetition. The greatest response of every filter over the document
is combined into one probability. The network is trained here, in numpy, on a
bounded sample of labelled texts.

Null texts count as empty; an empty text gets the score of a chunk of zeros.
Texts of any length are scored whole, in pieces that overlap by a chunk.
Repeated rows give repeated results. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.labelled import training_texts
from tidewater.llm.textarrays import blocks, utf8

STEP = 8
LAGS = range(2, 25)
PIECE = 1 << 20
GAP = 32


@dataclass
class Network:
    """Weights: byte vectors, the filters' two halves and offsets, and the output layer."""

    vectors: np.ndarray
    first: np.ndarray
    second: np.ndarray
    offset: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.vectors, self.first, self.second, self.offset, self.out, self.bias]


def _layout(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid out from multiples of STEP with gaps between: bytes, first chunk and end chunk of each."""
    sizes = np.diff(offsets)
    room = (sizes + GAP + STEP - 1) // STEP * STEP
    starts = np.cumsum(room) - room
    laid = np.zeros(int(room.sum()) + 2 * STEP, np.uint8)
    laid[np.arange(len(text)) + np.repeat(starts - offsets[:-1], sizes)] = text
    return laid, starts // STEP, starts // STEP + np.maximum(1, -(-sizes // STEP))


def _repeats(laid: np.ndarray) -> np.ndarray:
    four = np.zeros(len(laid), np.uint32)
    for i in range(4):
        four[:len(laid) - i] |= laid[i:].astype(np.uint32) << np.uint32(8 * i)
    again = np.zeros(len(laid), bool)
    for lag in LAGS:
        again[lag:] |= four[lag:] == four[:-lag]
    return again & (laid != 0)


def _inputs(net: Network, laid: np.ndarray, again: np.ndarray) -> np.ndarray:
    width = net.vectors.shape[1] + 1
    x = np.empty((len(laid), width), np.float32)
    x[:, :-1] = net.vectors[laid]
    x[:, -1] = again
    return x.reshape(-1, STEP * width)


def _responses(net: Network, x: np.ndarray) -> np.ndarray:
    return x[:-1] @ net.first + x[1:] @ net.second


def _probability(net: Network, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(pooled + net.offset, 0) @ net.out + net.bias, -30, 30)))


def pooled(net: Network, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Greatest response of each filter over each text."""
    best = np.full((len(offsets) - 1, len(net.offset)), -np.inf, np.float32)
    for first, last in blocks(offsets, PIECE):
        begin, end = int(offsets[first]), int(offsets[last])
        for at in range(begin, max(end, begin + 1), PIECE) if last - first == 1 else [begin]:
            stop = min(at + PIECE + STEP, end) if last - first == 1 else end
            bounds = np.array([0, stop - at]) if last - first == 1 else offsets[first:last + 1] - begin
            laid, starts, ends = _layout(text[at:stop], bounds)
            response = _responses(net, _inputs(net, laid, _repeats(laid)))
            top = np.maximum.reduceat(response, np.stack([starts, ends], 1).ravel())[::2]
            best[first:last] = np.maximum(best[first:last], top)
    return best


def train(texts: list[str], labels: list[int], filters: int = 24, vector: int = 5, epochs: int = 14,
          batch: int = 48, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by Adam on log loss; only the chunks that win the pooling carry a gradient."""
    rng = np.random.default_rng(seed)
    width = vector + 1
    shape = lambda *s: rng.normal(0, 1, s).astype(np.float32)
    net = Network(shape(256, vector) * 0.5, shape(STEP * width, filters) * 0.08, shape(STEP * width, filters) * 0.08,
                  np.zeros(filters, np.float32), shape(filters) * 0.2, np.zeros(1, np.float32))
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in net.arrays()]
    data = [t.encode() for t in texts]
    target, steps = np.array(labels, np.float32), 0
    for _ in range(epochs if data else 0):
        order = rng.permutation(len(data))
        for at in range(0, len(data), batch):
            chosen = order[at:at + batch]
            offsets = np.concatenate(([0], np.cumsum([len(data[i]) for i in chosen])))
            laid, starts, ends = _layout(np.frombuffer(b"".join(data[i] for i in chosen), np.uint8), offsets)
            x = _inputs(net, laid, _repeats(laid))
            response = _responses(net, x)
            winners = np.stack([s + response[s:e].argmax(0) for s, e in zip(starts, ends)])
            top = np.take_along_axis(response, winners, 0)
            hidden = np.maximum(top + net.offset, 0)
            error = (_probability(net, top) - target[chosen]) / len(chosen)
            d_top = error[:, None] * net.out * (hidden > 0)
            one, two = x[winners], x[winners + 1]
            d_first, d_second = np.einsum("bfi,bf->if", one, d_top), np.einsum("bfi,bf->if", two, d_top)
            d_vectors = np.zeros_like(net.vectors)
            for half, shift in ((net.first, 0), (net.second, STEP)):
                d_x = (d_top[:, :, None] * half.T[None]).reshape(*winners.shape, STEP, width)[..., :-1]
                places = laid[winners[..., None] * STEP + shift + np.arange(STEP)]
                np.add.at(d_vectors, places.ravel(), d_x.reshape(-1, vector))
            steps += 1
            for a, g, (m, v) in zip(net.arrays(), [d_vectors, d_first, d_second, d_top.sum(0), hidden.T @ error, error.sum()[None]], moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, rows: int = 1_800, most_chars: int = 20_000) -> Network:
    """Train on at most ``rows`` labelled texts of at most ``most_chars`` characters."""
    sample = training_texts(docs, labels, "quality", rows, most_chars).toPandas()
    sample = sample.sort_values(["text", "label"])
    return train(sample.text.tolist(), sample.label.tolist())


def score(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``score``, the probability of label 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _probability(net, pooled(net, *utf8(batch.column(1)))) if len(batch) else np.zeros(0)
            yield pa.record_batch([batch.column(0), pa.array(found.astype(np.float64))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
