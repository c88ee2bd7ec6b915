"""Every operator gives a defined result for nulls, empty and long texts, repeated rows and empty tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe, decontamination, license_spans, near_duplicates, personal_data, quality_network, quality_rules,
    repeated_passages, section_tokens, source_mix, token_alignment, toxicity,
)
from tidewater.llm.queries import vocabulary_file
from tidewater.session import run_folder

LONG = " ".join(f"w{i}" for i in range(60_000))
ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (None, "no id here"), (5, LONG), (6, "same text " * 12), (6, "same text " * 12)]
SCHEMA = "doc_id long, text string"


def _labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 7)] + [(None, 1, 1), (4, None, None)],
                                 "doc_id long, quality int, toxic int")


def _ranks(spark):
    return bpe.read_definition(spark, vocabulary_file("byte_bpe_50k.tiktoken"))


def _alignment(spark, docs):
    return token_alignment.align(docs, *(token_alignment.read_bytes(spark, vocabulary_file(f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


OPERATORS = {
    "quality network": lambda s, d: quality_network.score(d, quality_network.fit(d, _labels(s))),
    "quality rules": lambda s, d: quality_rules.judged(d, quality_rules.cascade_order(d)),
    "section tokens": lambda s, d: section_tokens.count_tokens(d, _ranks(s)),
    "toxicity": lambda s, d: toxicity.score(d, toxicity.fit(d, _labels(s))),
    "near duplicates": lambda s, d: near_duplicates.near_duplicates(d, run_folder(s, "test")),
    "personal data": lambda s, d: personal_data.find_spans(d, personal_data.learn_patterns(d, run_folder(s, "test"))),
    "byte pairs": lambda s, d: bpe.encode_decode(d, bpe.read_definition(s, vocabulary_file(bpe.VOCABULARY))),
    "licenses": lambda s, d: license_spans.scan(d),
    "repeated passages": lambda s, d: repeated_passages.without_repeats(d),
    "token alignment": _alignment,
    "source mix": lambda s, d: source_mix.mix(d, run_folder(s, "test")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    # Columns of these names also exist inside the operators.
    for column in ("id", "words", "digits", "component", "spans", "score", "kept", "h", "source", "size", "row", "groups"):
        docs = docs.withColumn(column, F.lit(uuid.uuid4().hex))
    got = [row.doc_id for row in OPERATORS[name](spark, docs).collect()]
    assert sorted(got, key=str) == sorted((r[0] for r in ROWS), key=str)
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


def test_repeated_row_leaks_once(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (None, ""), (9, "short")], "item_id long, text string")
    docs = spark.createDataFrame([*ROWS, (10, f"x {item} y"), (10, f"x {item} y")], SCHEMA)
    assert [tuple(r) for r in decontamination.leaks(docs, items).collect()] == [(10, 7, 1.0)]
    assert decontamination.leaks(docs, items.limit(0)).count() == 0
