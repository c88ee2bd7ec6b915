"""Passages that documents repeat from others, cut out by a depth-limited radix sort.

Every string of ``length`` bytes is a suffix that is ordered only that deep;
groups that are still equal then are exactly the repeated strings. The most
significant digit is taken first: the least of the hashed 20-byte pieces inside
a string, which equal strings share and neighbouring strings mostly share too,
so a run of neighbours travels as one row. Digits that only one document has
are dropped before any text moves. The next digit is a hash of the whole run:
runs equal in both digits are repeats, and where a digit has one run only,
nothing is left to sort. What remains, mostly at the edges of repeated passages,
is sent to tasks by digit and sorted there eight bytes at a time, singletons
leaving after every pass.

Equal runs inside one batch are settled on the spot, and digits whose rows would
outgrow a task, as a sample shows, are spread by whole strings, so that no
passage, however common, gathers in one task.

Null texts count as empty; texts shorter than ``length`` stay whole. Rows
without an id are returned whole and match nothing. Repeated rows do not count
as earlier documents and give repeated results. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textarrays import blocks, mixed, utf8

PIECE = 20
MOST_ROWS = 1_000_000

_VALUE = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _rolling(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, built from powers of two."""
    if len(text) < size:
        return np.zeros(0, np.uint64)
    part, width, out, done = _VALUE[text], 1, None, 0
    while width <= size:
        if size & width:
            if out is None:
                out = part.copy()
            else:
                n = len(text) - done - width + 1
                out = out[:n] * np.uint64(pow(_BASE, width, 2**64)) + part[done:done + n]
            done += width
        n = len(part) - width
        if n <= 0:
            break
        part = part[:n] * np.uint64(pow(_BASE, width, 2**64)) + part[width:]
        width *= 2
    return out[:max(0, len(text) - size + 1)]


def _least_of(values: np.ndarray, span: int) -> np.ndarray:
    """Least of the ``span`` values from each position on."""
    width = 1
    while 2 * width <= span:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - span + width], values[span - width:]) if span > width else values


def _packed(route: np.ndarray, columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Rows of whole numbers as one row per task that they go to, held byte by byte, so that they compress well."""
    part = (mixed(route.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    columns = np.stack([c.astype(np.int64)[order] for c in columns])
    cells = [np.ascontiguousarray(columns[:, a:b]).view(np.uint8).reshape(len(columns), b - a, 8).transpose(0, 2, 1).tobytes()
             for a, b in zip(starts, np.append(starts[1:], len(order)))]
    return pa.record_batch([pa.array(found, pa.int32()), pa.array(cells, pa.binary())], ["part", "cells"])


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    """The columns of all packed rows."""
    cells = [np.frombuffer(c.as_buffer(), np.uint8).reshape(width, 8, -1).transpose(0, 2, 1) for b in batches for c in b.column(1)]
    return np.ascontiguousarray(np.concatenate([np.zeros((width, 0, 8), np.uint8), *cells], 1)).view(np.int64)[:, :, 0]


def runs(pieces: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings with one digit: digit, document, first and last start (in the whole buffer)."""
    nothing = np.zeros(0, np.int64)
    if offsets[-1] < length:
        return nothing, nothing, nothing, nothing
    # 48 bits tell digits apart; the rest of the word stays zero and packs well.
    digit = (_least_of(mixed(pieces), length - PIECE + 1) >> np.uint64(16)).astype(np.int64)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = document[:len(digit)] == document[length - 1:]
    changes = np.ones(len(digit), bool)
    changes[1:] = (digit[1:] != digit[:-1]) | (document[1:len(digit)] != document[:len(digit) - 1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(digit)) - 1
    kept = inside[first]
    first, last = first[kept], last[kept]
    return digit[first], document[first], first, last


def _marks(pieces: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` bytes from each ``first`` on, from pieces that cover them all."""
    total = mixed(pieces[first + size - PIECE] + size.astype(np.uint64))
    for k in range(int(size.max(initial=0)) // PIECE):
        fits = (k + 1) * PIECE <= size
        total[fits] += mixed(pieces[first[fits] + k * PIECE] ^ np.uint64((k + 1) * _BASE % 2**64))
    return (mixed(total) >> np.uint64(16)).astype(np.int64)


def _compared(digit: np.ndarray, mark: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller id has the same run, and whether the run's digit has other runs, too."""
    order = np.lexsort((ids, mark, digit))
    new_digit, new_run = np.ones(len(order), bool), np.ones(len(order), bool)
    new_digit[1:] = np.diff(digit[order]) != 0
    new_run[1:] = new_digit[1:] | (np.diff(mark[order]) != 0)
    later, several = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = ids[order] > ids[order][np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
    if len(order):
        several[order] = (np.add.reduceat(new_run.astype(np.int64), np.flatnonzero(new_digit)) > 1)[np.cumsum(new_digit) - 1]
    return later, several


def _digits(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of digit and id in a batch of texts, in this order."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    text, offsets = utf8(batch.column(1))
    digits, holders = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in blocks(offsets):
        digit, document, *_ = runs(_rolling(text[offsets[a]:offsets[b]], PIECE), offsets[a:b + 1] - offsets[a], length)
        digits.append(digit)
        holders.append(ids[document + a])
    digit, holder = np.concatenate(digits), np.concatenate(holders)
    order = np.lexsort((holder, digit))
    digit, holder = digit[order], holder[order]
    fresh = np.ones(len(digit), bool)
    fresh[1:] = (digit[1:] != digit[:-1]) | (holder[1:] != holder[:-1])
    return digit[fresh], holder[fresh]


def _held_by_several(digit: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """Which of the rows, ordered by digit, have a digit with more than one holder."""
    if not len(digit):
        return np.zeros(0, bool)
    starts = np.flatnonzero(np.append(True, digit[1:] != digit[:-1]))
    several = np.minimum.reduceat(holder, starts) != np.maximum.reduceat(holder, starts)
    return np.repeat(several, np.diff(np.append(starts, len(digit))))


def _shared(texts: DataFrame, parts: int, length: int) -> DataFrame:
    """Ids with those of their digits that another document has, too.

    Digits that two documents of a batch share are settled there (``sure``);
    one row for each, with no holder, still tells the other batches.
    """
    nobody = np.iinfo(np.int64).min

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digit, holder = _digits(batch, length)
            sure = _held_by_several(digit, holder)
            told = np.unique(digit[sure])
            yield _packed(np.concatenate([np.where(sure, digit ^ holder, digit), told]), [
                np.concatenate([digit, told]), np.concatenate([holder, np.full(len(told), nobody)]),
                np.concatenate([sure, np.zeros(len(told), bool)])], parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, holder, sure = _unpacked(batches, 3)
        own = sure == 1
        yield pa.record_batch([pa.array(holder[own]), pa.array(digit[own])], ["id", "digit"])
        digit, holder = digit[~own], holder[~own]
        order = np.argsort(digit, kind="stable")
        digit, holder = digit[order], holder[order]
        hit = _held_by_several(digit, holder) & (holder != nobody)
        yield pa.record_batch([pa.array(holder[hit]), pa.array(digit[hit])], ["id", "digit"])

    sent = texts.mapInArrow(send, "part int, cells binary")
    return sent.repartitionById(parts, "part").mapInArrow(compare, "id long, digit long")


def common_digits(texts: DataFrame, length: int, most_rows: int, sample: int = 2_000) -> np.ndarray:
    """Digits that more than ``most_rows`` documents hold, judging by a sample; they change only how work is spread."""
    share = most_rows / max(texts.count(), 1)
    if share >= 1:
        return np.zeros(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_digits(batch, length)[0])], ["digit"])

    digits = texts.limit(sample).mapInArrow(run, "digit long").groupBy("digit").agg(F.count("*").alias("n"))
    return np.sort(np.array([r.digit for r in digits.where(F.col("n") >= max(3, share * sample)).select("digit").collect()], np.int64))


def _placed(texts: DataFrame, common: np.ndarray, parts: int, length: int) -> DataFrame:
    """Runs with a shared digit, told apart by a mark, and spans already known to be repeats, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            every, all_offsets = utf8(whole.column(1))
            for a, b in blocks(all_offsets):
                batch = whole.slice(a, b - a)
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                text, offsets = every[all_offsets[a]:all_offsets[b]], all_offsets[a:b + 1] - all_offsets[a]
                pieces = _rolling(text, PIECE)
                digit, document, first, last = runs(pieces, offsets, length)
                lists = batch.column(2)
                owner = np.repeat(np.arange(b - a), lists.value_lengths().fill_null(0).to_numpy())
                wanted = mixed(lists.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
                chosen = np.isin(mixed(digit.view(np.uint64)) + document.astype(np.uint64), wanted)
                digit, document, first, last = digit[chosen], document[chosen], first[chosen], last[chosen]
                # Strings of a common digit go one by one, sent by what the whole string is.
                spread = np.isin(digit, common)
                width = np.where(spread, 1, length - 1)
                times = (last - first) // width + 1
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                digit, document, first, last, spread, width = (np.repeat(x, times) for x in (digit, document, first, last, spread, width))
                first = first + step * width
                last = np.minimum(last, first + width - 1)
                mark = _marks(pieces, first, last - first + length)
                digit, mark = np.where(spread, mark, digit), np.where(spread, digit, mark)
                holder, start = ids[document], first - offsets[document]
                stop = start + last - first + length
                later, _ = _compared(digit, mark, holder)
                known = [c.to_numpy() for c in _merged(holder[later], start[later], stop[later]).columns]
                rest = [x[~later] for x in (holder, start, stop)]
                nothing = np.zeros(len(known[0]), np.int64)
                ids, start, stop = (np.concatenate(x) for x in zip(known, rest))
                digit, mark = np.concatenate([nothing, digit[~later]]), np.concatenate([nothing, mark[~later]])
                done = np.arange(len(ids)) < len(nothing)
                yield _packed(np.where(done, ids, digit), [digit, mark, ids, start, stop - start, done], parts)

    return texts.mapInArrow(run, "part int, cells binary")


def _undecided(placed: DataFrame, parts: int) -> DataFrame:
    """Spans known to be repeats (``digit`` null), and runs whose digit also has other runs, still to be sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, mark, ids, start, size, done = _unpacked(batches, 6)
        done, stop = done == 1, start + size
        earlier = [x[done] for x in (ids, start, stop)]
        digit, mark, ids, start, stop = (x[~done] for x in (digit, mark, ids, start, stop))
        later, several = _compared(digit, mark, ids)
        spans = _merged(*(np.concatenate([x, y[later]]) for x, y in zip(earlier, (ids, start, stop))))
        yield pa.record_batch([*spans.columns, pa.nulls(len(spans), pa.int64())], ["id", "start", "stop", "digit"])
        left = ~later & several
        yield pa.record_batch([pa.array(x[left]) for x in (ids, start, stop, digit)], ["id", "start", "stop", "digit"])

    return placed.repartitionById(parts, "part").mapInArrow(run, "id long, start long, stop long, digit long")


def _strings(texts: DataFrame) -> DataFrame:
    """The runs still to be sorted, with their bytes; spans known to be repeats pass through without."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = utf8(batch.column(1))
            lists = batch.column(2)
            document = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            start, stop = (lists.flatten().field(i).to_numpy() for i in (0, 1))
            digit = lists.flatten().field(2)
            known = digit.is_null().to_numpy(zero_copy_only=False)
            fits = stop <= np.diff(offsets)[document]  # not so where one id has several texts
            ids = batch.column(0).to_numpy()[document]
            spans = _merged(ids[known & fits], start[known & fits], stop[known & fits])
            yield pa.record_batch([pa.array(mixed(spans.column(0).to_numpy().view(np.uint64)).view(np.int64)), *spans.columns,
                                   pa.nulls(len(spans), pa.binary())], ["route", "id", "start", "stop", "string"])
            rest = ~known & fits
            size = (stop - start)[rest]
            ends = np.concatenate(([0], np.cumsum(size)))
            data = text[np.arange(ends[-1]) + np.repeat((offsets[document] + start)[rest] - ends[:-1], size)]
            strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
            yield pa.record_batch([digit.filter(pa.array(rest)), *(pa.array(x[rest]) for x in (ids, start, stop)), strings.cast(pa.binary())],
                                  ["route", "id", "start", "stop", "string"])

    return texts.mapInArrow(run, "route long, id long, start long, stop long, string binary")


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes equal to another for ``length`` bytes, and the group of each; most significant digit first."""
    group = np.zeros(len(suffixes), np.int64)
    for depth in [*range(0, length - 7, 8), length - 8]:
        digit = np.zeros(len(suffixes), np.uint64)
        for i in range(8):
            digit = digit << np.uint64(8) | data[suffixes + (depth + i)]
        order = np.lexsort((digit, group)) if depth else np.argsort(digit, kind="stable")
        suffixes, group, digit = suffixes[order], group[order], digit[order]
        differs = np.ones(len(suffixes) + 1, bool)
        differs[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        kept = ~(differs[:-1] & differs[1:])
        group = np.cumsum(differs[:-1])[kept]
        suffixes = suffixes[kept]
    return suffixes, group


def _merged(ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Spans, joined where they follow each other without a gap in the starts."""
    order = np.lexsort((start, ids))
    ids, start, stop = ids[order], start[order], stop[order]
    opens = np.ones(len(ids), bool)
    opens[1:] = (ids[1:] != ids[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(opens)
    return pa.record_batch([pa.array(ids[first]), pa.array(start[first]),
                            pa.array(np.maximum.reduceat(stop, first) if len(first) else stop)], ["id", "start", "stop"])


def _sorted(strings: DataFrame, parts: int, length: int) -> DataFrame:
    """Spans whose every string stands in a document with a smaller id, too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            done = pa.compute.is_null(batch.column(4))
            yield _merged(*(batch.filter(done).column(i).to_numpy() for i in (1, 2, 3)))
            held.append(batch.filter(pa.compute.invert(done)))
        held = [b for b in held if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids, start = table["id"].to_numpy(), table["start"].to_numpy()
        data, ends = utf8(table["string"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
        del table, held
        times = np.diff(ends) - length + 1
        row = np.repeat(np.arange(len(ids), dtype=np.int32), times)
        suffixes = np.arange(len(row)) + np.repeat(ends[:-1] - (np.cumsum(times) - times), times)
        found, group = repeated_suffixes(data, suffixes, length)
        if not len(found):
            return
        row = np.searchsorted(ends, found, "right") - 1
        opens = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.repeat(np.minimum.reduceat(ids[row], opens), np.diff(np.append(opens, len(group))))
        later = ids[row] > least
        at = (start[row] + found - ends[row])[later]
        yield _merged(ids[row][later], at, at + length)

    return strings.repartition(parts, "route").mapInArrow(run, "id long, start long, stop long")


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    most_rows: int = MOST_ROWS) -> DataFrame:
    """Per document: id, ``n_bytes``, removed ``spans`` (start and stop in UTF-8 bytes) and the bytes ``kept``.

    A byte is removed if a string of ``length`` bytes covers it that also
    starts in a document with a smaller id. ``most_rows`` is the number of rows
    with one digit that a task may get; it changes no result.
    """
    parts = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All joins below read the same shuffled texts; under a name of their own
    # their plans are equal, and Spark shuffles the texts once.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    texts = rows.where("id is not null")
    common = common_digits(texts, length, most_rows)
    shared = _shared(texts, parts, length).groupBy("id").agg(F.collect_list("digit").alias("digits"))
    placed = _placed(texts.join(shared, "id").select("id", "body", "digits"), common, parts, length)
    undecided = _undecided(placed, parts).groupBy("id").agg(F.collect_list(F.struct("start", "stop", "digit")).alias("places"))
    strings = _strings(texts.join(undecided, "id").select("id", "body", "places"))
    spans = _sorted(strings, parts, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                text, offsets = utf8(part.column(1))
                sizes, removed, kept = [], [], []
                for a, b, found in zip(offsets[:-1], offsets[1:], part.column(2)):
                    sizes.append(b - a)
                    spans, pieces, place = [], [], 0
                    edges = found.values if found.is_valid else None
                    if edges is not None:
                        start, stop = (np.minimum(edges.field(i).to_numpy(), b - a) for i in (0, 1))
                        order = np.argsort(start)
                        for x, y in zip(start[order].tolist(), stop[order].tolist()):
                            if spans and x <= spans[-1]["stop"]:
                                spans[-1]["stop"] = max(y, spans[-1]["stop"])
                            else:
                                spans.append({"start": x, "stop": y})
                    for span in spans:
                        pieces.append(text[a + place:a + span["start"]].tobytes())
                        place = span["stop"]
                    pieces.append(text[a + place:b].tobytes())
                    removed.append(spans)
                    kept.append(b"".join(pieces))
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, struct), pa.array(kept, pa.binary())],
                                      ["id", "n_bytes", "spans", "kept"])

    joined = texts.join(spans, "id", "left").select("id", "body", "found")
    loose = rows.where("id is null").select("id", "body", F.lit(None).cast("array<struct<start:bigint,stop:bigint>>").alias("found"))
    out = joined.union(loose).mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:bigint,stop:bigint>>, kept binary")
    return out.withColumnRenamed("id", id_col)
