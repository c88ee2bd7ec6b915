"""Quality rules as a short-circuit cascade.

Two base rules hold for every corpus: enough words, and not mostly repeated
phrases. The further rules are cheap tests of the text's make-up. What each
costs and how many documents it rejects is measured on a small sample, and
the cascade applies them in order of rejection per cost: a document leaves at
the first rule it fails, so later rules run only on what is left. The order
changes the work, never the verdict.

Null texts have no words and fail. Texts are measured whole. Repeated rows give
repeated results. Other columns are ignored.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import bound

WHITE = " \t\n\x0b\x0c\r"
_SPACE = "[\\x20\\x09-\\x0D]+"
_WORD = "[^\\x20\\x09-\\x0D]"


@dataclass(frozen=True)
class Rule:
    """A test that a good text fails only rarely; ``rejects`` is an expression over measured()."""

    name: str
    rejects: str


#: Shares are of the words or characters in words, in percent.
RULES = (
    Rule("symbols", "100 * n_symbols > 10 * word_chars"),
    Rule("repeated lines", "n_dup_lines >= 4 and 100 * n_dup_lines > 30 * size(split(text, '\\n'))"),
    Rule("long words", "word_chars > 25 * n_words"),
    Rule("shouting", "100 * (length(text) - length(replace(text, '!'))) > 8 * word_chars"),
    Rule("list marks", "100 * (length(text) - length(replace(text, '|'))) > 8 * word_chars"),
    Rule("no letters", "100 * length(regexp_replace(text, '[^\\\\p{L}]+', '')) < 50 * word_chars"),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that the text holds more than once."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    # Sorted by hash and place, equal windows are neighbours.
    again = bound(F.sort_array(windows), lambda s: F.transform(F.filter(
        s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)), lambda x: x.i))
    covered = bound(again, lambda p: F.size(F.array_distinct(F.concat(
        p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))
    return F.when(F.size(words) >= 4, covered).otherwise(0)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, text and the base measures.

    ``n_words``, ``word_chars``, ``n_symbols`` (of #*$%&|<>), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` and
    ``base_failed``.
    """
    rows = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD))
    rows = rows.select(
        id_col, "text",
        bound(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"))).alias("of_words"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    rows = rows.select(
        id_col, "text", F.col("of_words.n").cast("long").alias("n_words"), F.col("of_words.chars").cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", F.col("of_words.repeated").cast("long").alias("n_repeat_words"))
    return rows.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = 2_000, id_col: str = "doc_id",
                  text_col: str = "text", repeats: int = 4) -> list[Rule]:
    """The rules by rejection per cost, measured on a sample of about ``rows`` documents.

    The sample is drawn by the hash of the id, so each task reads out its own share.
    A rule is applied ``repeats`` times to each document, and what a job costs
    that applies none is taken off: so the rule's own work is what counts.
    """
    total = docs.count()
    if total > rows:
        docs = docs.where(F.pmod(F.xxhash64(id_col), F.lit(total)) < rows)
    sample = measured(docs.select(id_col, text_col), id_col, text_col).persist()
    again = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("time"))

    def seconds(rejects: Column) -> float:
        # Summed up instead of filtered by, as filters move below the repetition.
        job = again.agg(F.sum(F.when(rejects, F.col("time")).otherwise(0)))
        began = time.perf_counter()
        job.collect()
        return time.perf_counter() - began

    def cost(rejects: Column) -> float:
        # The first run also compiles the rule. Each is a job of its own, as a job run again reuses its shuffle.
        return min(seconds(rejects), seconds(rejects))

    rejected = sample.agg(*[F.count_if(~F.col("base_failed") & F.expr(rule.rejects)) for rule in rules]).first()
    idle = cost(F.col("base_failed"))
    # One rejection and a millisecond are assumed on top, so that no rule counts as useless or free.
    gains = [((n + 1) / max(cost(F.expr(rule.rejects)) - idle, 0.001), rule.name, rule) for n, rule in zip(rejected, rules)]
    sample.unpersist()
    return [rule for *_, rule in sorted(gains, key=lambda g: (-g[0], g[1]))]


def judged(docs: DataFrame, order: list[Rule] | tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Base measures per document, with ``kept``: true if neither the base rules nor the cascade reject it."""
    verdict = F.when(F.col("base_failed"), False)
    for rule in order:
        verdict = verdict.when(F.expr(rule.rejects), False)
    return measured(docs, id_col, text_col).withColumn("kept", verdict.otherwise(True)).drop("text")
