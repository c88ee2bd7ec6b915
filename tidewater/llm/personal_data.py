"""Personal data: fixed forms, and identifiers found by the company they keep.

E-mail addresses, IPv4 addresses, payment cards and phone numbers have forms
that can be stated. Other identifiers (customer numbers, account names) show by
their context, which is learned from the corpus itself: the stated forms are
seeds, the one to three words before or after them are candidate patterns, and
patterns and instances rate each other over a few rounds of joins. A pattern
that comes with an identifier almost wherever it occurs then marks the unknown
ones beside it. Those hold a digit, a sign or a capital inside the word.

Null texts count as empty; an empty text has no spans. Texts are searched
whole. Repeated rows give repeated results. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "other")

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and starting only where a run of digits starts: no text takes quadratic time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CHUNK = re.compile(r"\S++")
_UNLIKE_A_WORD = re.compile(r"[0-9]|\w[_.@#/\\-]\w|[a-z][A-Z]")
_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def stated_forms(text: str) -> list[Span]:
    """Spans (kind, start, end) of the stated forms, by kind and then start."""
    spans: list[Span] = []
    at, floor = text.find("@"), 0
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            spans.append(("email", start, floor := domain.end()))
        at = text.find("@", max(at + 1, floor))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The one to three words before and after a place, with a tab where the place is."""
    before = [w for w in _SPACE.split(text[max(0, start - 120):start].rstrip("\"'([{<").lower()) if w]
    after = [w for w in _SPACE.split(text[end:end + 120].lstrip(".,;:!?\"')]}|>").lower()) if w]
    return [" ".join(before[-n:]) + "\t" for n in range(1, min(3, len(before)) + 1)] + [
        "\t" + " ".join(after[:n]) for n in range(1, min(3, len(after)) + 1)]


def _unknown(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Chunks unlike plain words, of 5 to 64 characters, that no stated form touches."""
    if not _UNLIKE_A_WORD.search(text):
        return
    taken = sorted((a, b) for _, a, b in known)
    i = 0
    for m in _CHUNK.finditer(text):
        start, end = m.start(), m.end()
        while end > start and text[end - 1] in ".,;:!?\"')]}|":
            end -= 1
        while start < end and text[start] in "\"'([{":
            start += 1
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if 5 <= end - start <= 64 and not (i < len(taken) and taken[i][0] < end) and _UNLIKE_A_WORD.search(text, start, end):
            yield start, end


def evidence(docs: DataFrame) -> DataFrame:
    """Edges between patterns and instances: ``pattern``, ``instance``, ``seed`` and how often they met."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edges: Counter = Counter()
            for text in batch.text:
                if text:
                    known = stated_forms(text)
                    edges.update((p, text[a:b], True) for _, a, b in known for p in _patterns(text, a, b))
                    edges.update((p, text[a:b], False) for a, b in _unknown(text, known) for p in _patterns(text, a, b))
            yield pd.DataFrame([(*k, n) for k, n in edges.items()], columns=["pattern", "instance", "seed", "times"])

    found = docs.select("text").mapInPandas(find, "pattern string, instance string, seed boolean, times long")
    return found.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.sum("times").alias("times"))


def occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the words of each pattern occur in all documents, whatever stands beside them: ``pattern``, ``total``."""
    words = docs.select(F.split(F.btrim(F.lower("text"), F.lit(" \t\n\x0b\f\r")), "[ \\t\\n\\x0B\\f\\r]+").alias("words"))
    beside = F.arrays_zip(*[F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(3)])
    word = [F.col("w").getField(f"w{i}") for i in range(3)]
    runs = F.array(*[F.when(word[n - 1].isNotNull(), F.xxhash64(*word[:n])) for n in (1, 2, 3)])
    runs = words.where("words is not null").select(F.explode(beside).alias("w")).select(F.explode(runs).alias("run"))
    known = patterns.select("pattern", F.split(F.translate("pattern", "\t", ""), " ").alias("p"))
    known = known.select("pattern", F.when(F.size("p") == 1, F.xxhash64(F.get("p", F.lit(0)))).when(
        F.size("p") == 2, F.xxhash64(F.get("p", F.lit(0)), F.get("p", F.lit(1)))).otherwise(
        F.xxhash64(*[F.get("p", F.lit(i)) for i in range(3)])).alias("run"))
    counted = runs.join(known.select("run").distinct(), "run", "left_semi").groupBy("run").agg(F.count("*").alias("total"))
    return known.join(counted, "run").select("pattern", "total")


def rated_patterns(edges: DataFrame, totals: DataFrame, rounds: int = 3, prior: float = 2.0) -> DataFrame:
    """Rate patterns and instances by each other; returns ``pattern`` and ``trust``.

    A pattern's trust is the sum of its instances' ratings over all places where
    its words occur (``totals``), drawn to zero by ``prior`` unrated ones. An
    instance that is no seed is rated by the mean trust of its patterns, so
    agreement can spread but not create itself.
    """
    edges = edges.join(totals, "pattern", "left")
    rated = edges.withColumn("rating", F.col("seed").cast("double"))
    for step in range(rounds):
        # Words that touch an identifier are no words of their own in the totals.
        places = F.greatest(F.sum("times"), F.coalesce(F.max("total"), F.lit(0)))
        trust = rated.groupBy("pattern").agg((F.sum(F.col("rating") * F.col("times")) / (places + prior)).alias("trust"))
        if step == rounds - 1:
            return trust
        ratings = edges.where(~F.col("seed")).join(trust, "pattern").groupBy("instance").agg(F.avg("trust").alias("mean"))
        rated = edges.join(ratings, "instance", "left").select(
            "pattern", "instance", "seed", "times", "total", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("rating"))
    return rated


def learn_patterns(docs: DataFrame, folder: str, least_trust: float = 0.6, least_seeds: int = 8) -> DataFrame:
    """Table of the patterns to trust (``pattern``), learned from all documents.

    A pattern needs ``least_seeds`` different seeds, in a corpus of any size.
    ``folder`` takes the tables that the rounds read again, and the result.
    """
    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    edges = kept(evidence(docs), "evidence")
    seeded = kept(edges.where("seed").groupBy("pattern").count().where(F.col("count") >= least_seeds).select("pattern"), "seeded")
    totals = kept(occurrences(docs, seeded), "totals")
    trusted = rated_patterns(edges.join(seeded, "pattern", "left_semi"), totals).where(F.col("trust") >= least_trust)
    return kept(trusted.select("pattern"), "patterns")


def _row_key(row_id: Column, text: Column) -> Column:
    """128 bits that stand for a document; with the id, so that copies of a text spread over tasks."""
    return F.struct(F.xxhash64(row_id, text).alias("a"), F.xxhash64(F.lit("b"), row_id, text).alias("b"))


def _known_by_context(docs: DataFrame, patterns: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document with any: ``found_key`` and ``found``, the places of unknown identifiers beside a trusted pattern."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [(i, a, b, p) for i, text in enumerate(part.column(1).to_pylist()) if text
                        for a, b in _unknown(text, stated_forms(text)) for p in _patterns(text, a, b)]
                of, start, end, pattern = zip(*rows) if rows else ((), (), (), ())
                yield pa.record_batch([part.column(0).take(pa.array(of, pa.int64())), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                                       pa.array(pattern, pa.string())], ["found_key", "start", "end", "pattern"])

    places = docs.select(_row_key(F.col(id_col), F.col(text_col)).alias("found_key"), F.col(text_col)).mapInArrow(
        run, "found_key struct<a:bigint,b:bigint>, start bigint, end bigint, pattern string")
    return places.join(patterns, "pattern", "left_semi").groupBy("found_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"))


def find_spans(docs: DataFrame, patterns: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``spans``, structs of kind, start and end in characters.

    Stated forms come first, by kind and start; then, as kind ``other``, the
    unknown identifiers beside a trusted pattern.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in stated_forms(text)] if text else []
                     for at in range(0, len(batch), 256) for text in batch.column(2).slice(at, 256).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.list_(struct))], ["id", "key", "stated"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), _row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    stated = rows.mapInArrow(run, f"id {kind}, key struct<a:bigint,b:bigint>, stated array<struct<kind:string,start:bigint,end:bigint>>")
    known = _known_by_context(docs, patterns, id_col, text_col)
    more = F.transform("found", lambda s: F.struct(F.lit("other").alias("kind"), s.start.alias("start"), s.end.alias("end")))
    spans = F.when(F.col("found").isNull(), F.col("stated")).otherwise(F.concat("stated", more))
    return stated.join(known, F.col("key") == F.col("found_key"), "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def masked(docs: DataFrame, patterns: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every span's text replaced by its kind in brackets; null stays null."""

    def mask(text: str, others: Iterable[dict]) -> str:
        known = stated_forms(text) + [("other", s["start"], s["end"]) for s in others]
        parts, at = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in known):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            elif end > at:  # overlaps the span before: what sticks out goes with it
                start = at
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.pandas_udf("string")
    def masked_texts(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([mask(t, () if f is None else f) if t else t for t, f in zip(texts, found, strict=True)], dtype=object)

    known = _known_by_context(docs, patterns, id_col, text_col)
    joined = docs.join(known, _row_key(docs[id_col], docs[text_col]) == known["found_key"], "left")
    return joined.select(*[masked_texts(docs[c], known["found"]).alias(c) if c == text_col else docs[c] for c in docs.columns])
