"""Conversation repair, token alignment and source mixing against plain versions, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
from collections import Counter
from itertools import product

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import conversation_repair, source_mix, token_alignment
from tidewater.llm.queries import repaired_conversations, vocabulary_file
from tidewater.session import run_folder

TURNS = "conv_id long, turn long, role string, text string"


def _cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Search over all edits of (role initial, must go, truncated) by cost, then by letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        state = roles[-1:]
        if at == len(turns) and (not roles or (state == "a")):
            return cost, letters
        if (at, state) in seen:
            continue
        seen.add((at, state))
        asked = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 3, letters + "I", at, roles + asked))
        if at < len(turns):
            role, gone, cut = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles))
            if not gone:
                heapq.heappush(queue, (cost + 3 + 3 * cut, letters + "R", at + 1, roles + asked))
                if role == asked or (role == "s" and not roles):
                    heapq.heappush(queue, (cost + 3 * cut, letters + "K", at + 1, roles + role))
    raise AssertionError


def test_cheapest_edits_of_all_short_conversations():
    kinds = [(r, False, cut) for r in "sua?" for cut in (False, True)] + [("u", True, False)]
    symbol = lambda t: conversation_repair.SYMBOLS[8 + 1 if t[1] else 4 * t[2] + "sua?".index(t[0])]
    rng = random.Random(1)
    cases = [c for n in range(1, 4) for c in product(kinds, repeat=n)] + [rng.choices(kinds, k=9) for _ in range(300)]
    cases += [[k] * n for k in kinds for n in (17, 64)]
    for turns in cases:
        assert conversation_repair.cheapest_edits("".join(map(symbol, turns))) == _cheapest(list(turns)), turns


def test_long_runs_take_the_same_edits_as_short_ones():
    # Every second of the user's turns becomes the assistant's.
    assert conversation_repair.cheapest_edits("B" * 100_000) == (150_000, "KR" * 50_000)


def test_conversations_with_every_fault(spark):
    rng = random.Random(2)
    texts = ["", " \t", "Yes.", "No!", "and then", "Why? ", None]
    rows = [(c, rng.choice([None, *range(-3, 9_000, 700)]), rng.choice(["system", "user", "assistant", "", "tool", None]), rng.choice(texts))
            for c in range(60) for _ in range(rng.randrange(1, 12))]
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hi.")]
    found = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, got in found.items():
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv_id]
        digest = lambda r, x: hashlib.md5(f"{len(r)}:{r}:{x}".encode()).digest()
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], digest(t[1], t[2])))
        faults, seen = [], set()
        for _, role, text in turns:
            end = text.strip(" \t\n")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        plan = [((r[:1] if r[:1] in "sua" else "?") or "?", f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(turns, faults)]
        assert (got.cost, got.audit) == _cheapest(plan)
        left, out = iter(turns), []
        for letter in got.audit:
            asked = "assistant" if out and out[-1][0] == "u" else "user"
            if letter == "I":
                out.append(f"{asked}:")
                continue
            _, role, text = next(left)
            if letter != "D":
                out.append(f"{asked if letter == 'R' else role}:{text}")
        assert got.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0


@pytest.fixture(scope="module")
def files() -> tuple[bytes, bytes]:
    return tuple(open(vocabulary_file(f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _mixed_texts() -> list[str]:
    rng = random.Random(3)
    parts = ["the", "Ünïcode", "don't", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\xa0", "　", "123", "...", "日本語", "<s>", "<|endoftext|>",
             "é", "🙂", "\x00", ";\r", "_", "ing", "A" * 70, " \t ", " "]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1_500)]


def test_tokens_equal_those_of_whole_texts(files):
    aligner = token_alignment.Aligner(files[0].decode(), files[1])
    a, b = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    assert aligner.by_word
    for text in _mixed_texts():
        groups = [g.split("|") for g in aligner.text(text).groups.split(";")]
        for side, ids in ((0, a.encode(" " + text, add_special_tokens=False).ids), (1, b.encode(text))):
            assert [int(i) for g in groups for i in g[side].split(",")] == ids, repr(text)


def test_alignment_against_byte_ranges(spark, files):
    a = Tokenizer.from_str(files[0].decode())
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    texts = {1: "Tokens overlap unevenly, antidisestablishmentarianism!", 2: None, 3: "", 4: "a▁b", 5: "antidisestablishmentarianism again\n\nand again",
             6: "overlap " * 400, 7: "été" * 90}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(6, texts[6], "y")], "doc_id long, text string, groups string")
    links = {}
    for i, text in texts.items():
        if not text or "▁" in text:
            continue
        raw, spans = (" " + text).encode(), []
        names = [[len(a.id_to_token(t)) for t in a.encode(" " + text, add_special_tokens=False).ids],
                 [1 if b.is_byte(t) else len(b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text)]]
        assert all(sum(n) == len(raw) for n in names)
        for lengths, ids in zip(names, (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text))):
            at, side = 0, []
            for n, t in zip(lengths, ids):
                side.append((at, at + n, t))
                at += n
            spans.append(side)
        links[i] = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]], spans
    counts = Counter(pair for i, (found, _) in links.items() for pair in set(found) for _ in range(2 if i == 6 else 1))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    aligned = token_alignment.align(docs, *files).withColumn("row", F.monotonically_increasing_id())
    path = f"{run_folder(spark, 'test')}/aligned"
    aligned.write.parquet(path)
    aligned = spark.read.parquet(path)
    rows = token_alignment.rated(aligned, token_alignment.pair_counts(aligned)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 5, 6, 6, 7]
    for r in rows:
        if r.doc_id not in links:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == (0, 0, 0, 0, 0, 0, "")
            continue
        found, (left, right) = links[r.doc_id]
        cuts = sorted({s[1] for s in left} & {s[1] for s in right})
        listed = lambda side, low, high: ",".join(str(t) for s, e, t in side if low < e <= high)
        assert r.groups == ";".join(f"{listed(left, low, high)}|{listed(right, low, high)}" for low, high in zip([0, *cuts], cuts))
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(left), len(right), len(cuts), len(found))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found))
    assert token_alignment.align(docs.limit(0), *files).count() == 0


def test_common_ends_by_bisection():
    rng = random.Random(4)
    for _ in range(500):
        a, b = (sorted({*rng.sample(range(1, 60), rng.randrange(1, 40)), 60}) for _ in range(2))
        assert token_alignment.common_groups(a, b) == [(a.index(e) + 1, b.index(e) + 1) for e in a if e in b]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    sources = {"a": 900, "b": 300, "c": 100, "d": 5, "\U0001f600": 50, None: 200}
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), s, 1) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(-1, None, "a", 1), (-2, "", "void", 1), (7, rows[7][1], "a", 1), (None, "no id", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    found = source_mix.mix(docs, run_folder(spark, "test")).collect()
    again = source_mix.mix(docs.repartition(3), run_folder(spark, "test")).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)
    source_of = {r[0]: r[2] for r in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        s = source_of[r.doc_id]
        size[s] += r.size
        taken[s] += r.size * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 2
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(size.values()), set()
    while True:
        rate = (total - sum(2 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        above = {s for s in order if 2 * size[s] <= rate * weight[s]}
        if above == full:
            break
        full = above
    for s in order:
        assert target[s] == pytest.approx(2 * size[s] if s in full else rate * weight[s])
        assert abs(taken[s] - target[s]) <= (1 if len(size) and sources.get(s, 0) >= 50 else 60)
    assert {r.source_size for r in found if source_of[r.doc_id] is None} == {size[None]}


def test_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mix(docs, run_folder(spark, "test")).count() == 0
    docs = spark.createDataFrame([(1, "", None), (2, None, "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.target, r.copies) for r in source_mix.mix(docs, run_folder(spark, "test")).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
