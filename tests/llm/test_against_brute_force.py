"""Operators against plain Python versions of what they promise, on small texts that the tests make up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import (
    bpe, decontamination, license_spans, near_duplicates, personal_data, quality_network, quality_rules,
    repeated_passages, section_tokens, toxicity,
)
from tidewater.llm.queries import vocabulary_file
from tidewater.session import run_folder

SCHEMA = "doc_id long, text string"


def _texts(seed: int, n: int, words: int = 80, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(words)) for _ in range(n)]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicate_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, rows = random.Random(3), []
    for text in _texts(1, 12):
        words = text.split()
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((rng.randrange(10**6), " ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy)))
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t).split()
    # An upper-case é stays apart from é, so such copies are texts of their own.
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, t in rows for w in [lower(t)]}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "test")).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_rows_grow_in_proportion_to_a_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    text, sizes = _texts(11, 1, 300)[0].split(), []
    for n in (100, 200):
        rows = [(i, " ".join([*text[:i % 300], f"x{i}", *text[i % 300:]])) for i in range(n)]
        folder = run_folder(spark, "test")
        found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), folder)
        assert {r.component_id for r in found.collect()} == {0}
        members, groups = (spark.read.parquet(f"{folder}/{name}") for name in ("members", "groups"))
        sizes.append(members.count() + (groups.agg(F.sum(F.size("ids"))).first()[0] or 0))
    assert sizes[1] <= 2.2 * sizes[0]


def test_links_between_components():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [9], [1, 2, 3, 4, 6], [9, 10])]
    links = list(near_duplicates.joining_links([1, 2, 3, 4, 5], np.array([1, 2, 3, 4, 5]), sets, 75))
    assert len(links) == 2 and {x for link in links for x in link} == {1, 2, 4}


@pytest.mark.parametrize("most_rows", [2, 10**6])
def test_repeated_passages(spark, most_rows):
    rng, shared = random.Random(5), _texts(6, 3, 20)
    rows = [(i, " ".join([*rng.sample(shared, rng.randrange(3)), text, rng.choice(shared), "a" * rng.randrange(150)]))
            for i, text in enumerate(_texts(7, 25, 15))]
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = text.encode()
        for j in range(len(data) - 49):
            first.setdefault(data[j:j + 50], i)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA), most_rows=most_rows).collect()}
    for i, text in rows:
        data, gone = text.encode(), set()
        for j in range(len(data) - 49):
            if first[data[j:j + 50]] < i:
                gone.update(range(j, j + 50))
        assert found[i] == bytes(b for j, b in enumerate(data) if j not in gone)


def test_encoding_equals_the_library():
    path, rng = vocabulary_file(bpe.VOCABULARY), random.Random(2)
    with open(path, encoding="utf-8") as f:
        encoder = bpe.WordPairEncoder(f.read(), remembered=50)
    library = Tokenizer.from_file(path)
    parts = ["Hello", "world's", " ", "\n", "\x1c", "ΑΣ", "É", "é", "İ", "12", "½", "日本", "<|endoftext|>", "<|", "!!", "'LL", "\xa0"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        expected = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert ids.tolist() == expected
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_stated_forms_of_personal_data():
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda t: re.sub("[^0-9]", "", t)
    good = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
            "card": lambda t: 13 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t)), "phone": lambda t: 9 <= len(digits(t)) <= 15}
    # Made-up contact details, cut and joined at random.
    parts = ["a.b", "@", ".", "x-y.org", "+", "1", "023", "256", " ", "-", "(", "é", "4532015112830366", "+1 (301) 555-0346", "10.0.0.1"]
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(10)))
        assert personal_data.stated_forms(text) == [(k, *m.span()) for k, p in forms.items() for m in re.finditer(p, text) if good[k](m[0])]
    assert personal_data.passes_luhn("4532015112830366") and not personal_data.passes_luhn("4532015112830367")


def test_context_finds_unknown_identifiers(spark):
    # Made-up account lines: known forms follow the cue, and so does an identifier of another form.
    rows = [(i, f"text {i} customer contact: u{i}@example.org end of note") for i in range(40)] + [(99, "my customer contact: AB-77-x1 and room 12345x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    patterns = personal_data.learn_patterns(docs, run_folder(spark, "test"))
    assert {r.pattern for r in patterns.collect()} == {"contact:\t", "customer contact:\t", "\tend", "\tend of", "\tend of note"}
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_spans(docs, patterns).collect()}
    assert spans[99] == [("other", 21, 29)]
    masked = {r.doc_id: r.text for r in personal_data.masked(docs, patterns).collect()}
    assert masked[99] == "my customer contact: [other] and room 12345x" and "[email]" in masked[0]


def test_cues_of_one_word_and_after_the_identifier(spark):
    # Made-up lines: the words around the cues change, and "the" mostly leads elsewhere.
    rows = [(i, f"n{i}a Contact: u{i}@example.org x{i} the v{i}@example.org (verified) the day the night the sea") for i in range(12)]
    rows += [(90, "other Contact: jane_doe left"), (91, "so QX-1207 (verified) now"), (92, "see the B52-bomber fly"), (93, "Contact: nobody")]
    docs = spark.createDataFrame(rows, SCHEMA)
    patterns = personal_data.learn_patterns(docs, run_folder(spark, "test"))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_spans(docs, patterns).where("doc_id >= 90").collect()}
    assert found == {90: [("other", 15, 23)], 91: [("other", 3, 10)], 92: [], 93: []}


def test_rare_cue_in_a_large_corpus(spark):
    # Made-up lines: 200,000 different contexts of numbers, and one source with ten known forms after its cue.
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(100)), lambda i: F.concat_ws("", F.lit("w"), "id", F.lit(" v"), i, F.lit(" 12345"), i))).alias("text"))
    rows = [(-i, f"desk {i} member ref u{i}@example.org") for i in range(1, 11)] + [(-99, "see member ref QX-1207")]
    docs = many.union(spark.createDataFrame(rows, SCHEMA))
    patterns = personal_data.learn_patterns(docs, run_folder(spark, "test"))
    found = personal_data.find_spans(docs.where("doc_id = -99"), patterns).first()
    assert [tuple(s) for s in found.spans] == [("other", 15, 22)]


def test_rule_measures(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(["a", "b ", "c\n", "# ", "\n", "\t", "é "]) for _ in range(rng.randrange(200)))) for i in range(60)]
    for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect():
        text = rows[r.doc_id][1]
        words, lines, seen = text.split(), 0, set()
        for line in text.split("\n"):
            lines += bool(line.strip()) and line in seen
            seen.add(line)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), lines, len(repeated))


def test_long_white_space_is_encoded_as_in_short_texts(monkeypatch):
    with open(vocabulary_file("byte_bpe_50k.tiktoken")) as f:
        ranks = f.read()
    split = section_tokens.encoding(ranks)[0]
    for text in (" " * 1_000_000 + "a", "b" + "\n" * 1_000_000 + "b", "a" * 1_000_000, "x" + " " * 1_000_000):
        edges = section_tokens.token_edges(ranks, text)
        assert edges[0] == 0 and edges[-1] == len(text) and (np.diff(edges) > 0).all()
    monkeypatch.setattr(section_tokens, "LONG_SPACE", re.compile(section_tokens.LONG_SPACE.pattern.replace("50000", "2")))
    rng = random.Random(8)
    for _ in range(2_000):
        text = "".join(rng.choices(["a", "don't", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "!", "12"], k=12))
        assert section_tokens.encoded(ranks, text) == split.encode_ordinary(text), repr(text)


def test_section_tokens_add_up(spark):
    ranks = bpe.read_definition(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    text = "First line 日本\n\n  second line, longer\nlast"
    for rule in ("first", "share"):
        row = section_tokens.count_tokens(spark.createDataFrame([(1, text)], SCHEMA), ranks, rule=rule).first()
        assert len(row.section_tokens) == 4 and sum(row.section_tokens) == pytest.approx(row.n_tokens)
    edges = np.array([0, 3, 5])  # two tokens: [0, 3) and [3, 5)
    one, two = np.array([0, 1]), np.array([1, 5])
    assert section_tokens.allocated(edges, one, two, "first").tolist() == [1, 1]
    assert section_tokens.allocated(edges, one, two, "share").tolist() == pytest.approx([1 / 3, 5 / 3])


def test_leak_with_changed_words(spark):
    item = [f"b{i}" for i in range(24)]
    changed = [w if i % 8 != 5 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "so " + " ".join(changed) + " it is"), (2, " ".join(item[:6])), (3, "clean")], SCHEMA)
    found = decontamination.leaks(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, round(r.overlap, 3)) for r in found] == [(1, 5, 0.875)]


@pytest.mark.parametrize("n", range(1, 18))
def test_some_seed_fits_wherever_half_the_words_stay(n):
    seeds = [*decontamination.SEEDS, *decontamination.FURTHER_SEEDS.get(n, ())]
    for kept in map(set, combinations(range(n), max(min(n, 3), (n + 1) // 2))):
        assert any(all(at + i in kept for i in seed) for at in kept for seed in seeds)


def test_short_items_are_found_at_every_length(spark):
    """Every item of up to 12 made-up words, against documents that keep some of them in place."""
    rng = random.Random(8)
    items = {n: [f"s{n}x{i}" for i in range(n)] for n in range(1, 13)}
    docs, expected = {}, {}
    for n, item in items.items():
        for kept in rng.sample(range(2 ** n), min(2 ** n, 40)):
            doc = len(docs)
            docs[doc] = " ".join(["so", *(w if kept >> i & 1 else "other" for i, w in enumerate(item)), "it is"])
            if kept.bit_count() >= max(min(n, 3), n / 2):
                expected[doc, n] = kept.bit_count() / n
    found = decontamination.leaks(spark.createDataFrame(list(docs.items()), SCHEMA), spark.createDataFrame(
        [(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.overlap for r in found} == pytest.approx(expected)


def test_rules_are_ordered_by_rejection_per_cost(spark):
    """Made-up rules: one that rejects half of the texts, one that rejects as many but costs far more, one that rejects none."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60 + i % 2))) for i in range(400)]
    rules = (quality_rules.Rule("idle", "n_words < 0"),
             quality_rules.Rule("slow", "length(regexp_replace(repeat(text, 50), '[a-z]+', '')) > 0 and n_words = 61"),
             quality_rules.Rule("quick", "n_words = 61"))
    docs = spark.createDataFrame(rows, SCHEMA)
    order = quality_rules.cascade_order(docs, rules, rows=200)
    assert [r.name for r in order][0] == "quick"
    kept = {r.doc_id for r in quality_rules.judged(docs, order).where("kept").collect()}
    assert kept == {i for i, _ in rows if i % 2 == 0}


def test_leaks_with_every_fourth_or_any_words_changed(spark):
    rng, items, rows = random.Random(6), {}, []
    for k in range(60):
        items[k] = item = [f"i{k}x{i}" for i in range(15 + k % 30)]
        changed = set(range(k % 4, len(item), 4)) if k < 20 else set(rng.sample(range(len(item)), len(item) // 2))
        rows.append((k, " ".join(["so", *["other" if i in changed else w for i, w in enumerate(item)], "it is"]), 1 - len(changed) / len(item)))
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA)
    found = decontamination.leaks(docs, spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.overlap for r in found.collect()} == pytest.approx({(k, k): share for k, _, share in rows})


def test_matches_from_far_apart_are_not_added_up(spark):
    stock = "which of the following best describes the".split()
    item = [*stock, *"role of the cell wall in the growth".split(), "of", "plants"]
    # Other questions with the same start, and each with another one of the item's words where it should be.
    others = [[*stock, *(w if i == k % 10 else f"o{k}x{i}" for i, w in enumerate(item[7:]))] for k in range(30)]
    moved = [*item[:9], "whole", *item[9:]]
    docs = spark.createDataFrame([(1, " ".join(sum(others, []))), (2, " ".join(["so", *moved]))], SCHEMA)
    found = decontamination.leaks(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, 5, 1.0)]


def test_notice_with_a_word_added(spark):
    rows = [(1, "x Permission is hereby granted, totally free of charge, to any person obtaining a copy of this software y"),
            (2, "cc by cc by all rights reserved"), (3, "permission to enter")]
    found = {r.doc_id: r for r in license_spans.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].labels == ["mit"] and 0.6 <= found[1].score < 1 and found[1].places == []
    assert [tuple(p) for p in found[2].places] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4)]
    assert found[3].labels == [] and found[3].score == 0


def test_disguised_words_and_exceptions():
    automaton = toxicity.Lexicon({" clown": 5.0, " idiot ": 5.0}).automaton()
    total = lambda text: toxicity.features(automaton, text)[0]
    assert total("You 1d10t!") == total("an іdiоt") == total("CLOWNS") > 0  # the second holds Cyrillic letters
    assert total("a clown fish") == total("idiotic") == total("") == 0


def _held_out_scores(spark, folder, module, label):
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = module.score(docs, module.fit(docs, labels)).join(labels, "doc_id").collect()
    return [(r.score, r[label]) for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]


@pytest.mark.parametrize("module,label,threshold,least", [(quality_network, "quality", 0.3, 0.95), (toxicity, "toxic", 0.5, 0.93)])
def test_held_out_accuracy(spark, data_root, module, label, threshold, least):
    scores = _held_out_scores(spark, os.path.join(data_root, "sf0.1"), module, label)
    assert np.mean([(score >= threshold) == bool(true) for score, true in scores]) >= least
