"""Column expressions over words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often body names it.

    A lambda's argument, unlike a column, is never replaced by the expression it
    stands for when the optimizer merges projections or moves filters.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def plain_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters; none for null."""
    spaced = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def windows(words: Column, *masks: tuple[int, ...]) -> Column:
    """For each mask, hashes (``h``) of the words at its offsets from every place (``at``) where it fits."""
    def places(mask: tuple[int, ...]) -> Column:
        return F.when(F.size(words) > mask[-1], F.transform(
            F.sequence(F.lit(0), F.size(words) - 1 - mask[-1]),
            lambda i: F.struct(F.xxhash64(F.lit(mask[1]), *[F.get(words, i + m) for m in mask]).alias("h"), i.alias("at"))))
    return F.flatten(F.filter(F.array(*map(places, masks)), lambda x: x.isNotNull()))
