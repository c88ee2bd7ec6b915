"""Card validation: classify every card line by the first check it fails.

Checks run in a fixed order -- parse, required, issuer, card_type, card_format,
luhn, type -- and the first failure names the line's ``stage`` (null when the
line is accepted). The whole chain is one projection over the lines plus two
joins against the broadcast allow-lists, so the card lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.cards import card_digits, card_number_status, is_ascii_digits
from tidewater.functions.text import split_fields, strip_outer
from tidewater.functions.times import card_timestamp
from tidewater.operators.ingest import drop_header_rows, split_card_fields
from tidewater.operators.ordering import with_context_copies
from tidewater.schemas import CARD_COLUMNS, CARD_STAGES
from tidewater.sources.lookups import allowed_key_tables, allowed_keys

# Reason text per stage. Reasons name the check only: they never embed the
# row, so a card number or CVV cannot leak into the dead-letter table.
STAGE_REASONS = {
    "parse": "line_does_not_have_eleven_fields",
    "required": "card_number_cvv_or_expiry_missing",
    "issuer": "issuer_not_on_allow_list",
    "card_type": "card_type_not_on_allow_list",
    "card_format": "card_number_not_numeric",
    "luhn": "card_number_fails_checksum",
    "type": "cvv_or_event_time_not_typed",
}


def _present(c: Column) -> Column:
    return F.length(c) > 0


def _cvv_number(cvv: Column) -> Column:
    return F.when(is_ascii_digits(cvv), cvv.try_cast("bigint"))


def _with_list_flags(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Card rows with ``_issuer_ok`` and ``_type_ok``: true for allowed keys, else null."""
    issuer_keys, type_keys = allowed_key_tables(lookups)
    issuers = issuer_keys.withColumn("_issuer_ok", F.lit(True))
    types = type_keys.withColumn("_type_ok", F.lit(True))
    return rows.join(issuers, "IssuerName", "left").join(types, "CardType", "left")


def _first_failure(unparsed: Column, event_time: Column) -> Column:
    """The first check that a row of ``_with_list_flags`` fails, null if none."""
    status = card_number_status(F.col("Card_Number"))
    typed_ok = _cvv_number(F.col("CVV")).isNotNull() & event_time.isNotNull()
    return (
        F.when(unparsed, F.lit("parse"))
        .when(
            ~(_present(F.col("Card_Number")) & _present(F.col("CVV")) & _present(F.col("ExpiryDate"))),
            F.lit("required"),
        )
        .when(F.col("_issuer_ok").isNull(), F.lit("issuer"))
        .when(F.col("_type_ok").isNull(), F.lit("card_type"))
        .when(status == "card_format", F.lit("card_format"))
        .when(status == "luhn", F.lit("luhn"))
        .when(~typed_ok, F.lit("type"))
    )


def route_valid_invalid(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every non-header card line with its 11 fields (by position) and ``stage``.

    ``lookups`` is the output of ``lookup_table_load``. Other input columns are
    kept. Lines with too few fields have the missing fields null.
    """
    rows = _with_list_flags(split_card_fields(drop_header_rows(lines, "cards")), lookups)
    stage = _first_failure(F.col("field_count") != 11, card_timestamp(F.col("event_timestamp")))
    keep = [c for c in lines.columns if c not in ("line",) and c not in CARD_COLUMNS]
    return rows.select(*keep, "line", *CARD_COLUMNS, stage.alias("stage"))


def accepted_records(routed: DataFrame) -> DataFrame:
    """Accepted lines in the accepted-table form: typed time and CVV."""
    keep = [c for c in routed.columns if c not in CARD_COLUMNS and c not in ("stage", "line")]
    typed = {
        "event_timestamp": card_timestamp(F.col("event_timestamp")),
        "CVV": _cvv_number(F.col("CVV")),
    }
    return routed.filter(F.col("stage").isNull()).select(
        *keep,
        *[typed.get(c, F.col(c)).alias(c) for c in CARD_COLUMNS],
        F.lit(True).alias("is_luhn_valid"),
    )


def _reason(stage: Column) -> Column:
    mapping = F.create_map(*[x for k, v in STAGE_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[stage]


def _safe_reason(reason: Column, card: Column, cvv: Column) -> Column:
    """Fall back to the bare stage code if the reason happens to contain the
    row's own card number or CVV text (e.g. a CVV that is a single letter)."""
    def leaks(text: Column) -> Column:
        return (
            (F.coalesce(F.length(card), F.lit(0)) > 0) & F.coalesce(F.instr(text, card) > 0, F.lit(False))
        ) | ((F.coalesce(F.length(cvv), F.lit(0)) > 0) & F.coalesce(F.instr(text, cvv) > 0, F.lit(False)))

    fallback = F.upper(F.regexp_replace(reason, "[^a-z]", ""))
    return F.when(~leaks(reason), reason).when(~leaks(fallback), fallback).otherwise(F.lit("#"))


def dead_letter_records(routed: DataFrame) -> DataFrame:
    """Rejected lines in the dead-letter form, with stage and a reason.

    Fields stay text (CVV included); event_timestamp is typed, null when it is
    not a valid time.
    """
    keep = [c for c in routed.columns if c not in CARD_COLUMNS and c not in ("stage", "line")]
    return routed.filter(F.col("stage").isNotNull()).select(
        *keep,
        *[
            (card_timestamp(F.col(c)) if c == "event_timestamp" else F.col(c)).alias(c)
            for c in CARD_COLUMNS
        ],
        F.lit(False).alias("card_valid"),
        "stage",
        _safe_reason(_reason(F.col("stage")), F.col("Card_Number"), F.col("CVV")).alias("error"),
    )


def recheck_dead_letters(dead: DataFrame, lookups: DataFrame) -> DataFrame:
    """Dead letters with ``new_stage``, the check they fail under ``lookups`` (null: none).

    Lines that did not parse stay so, as the table lacks their text.
    """
    stage = _first_failure(F.col("stage") == "parse", F.col("event_timestamp"))
    return _with_list_flags(dead, lookups).select(*dead.columns, stage.alias("new_stage"))


def released_records(rechecked: DataFrame) -> DataFrame:
    """Rechecked dead letters that pass now, in the accepted-table form."""
    dropped = ("card_valid", "stage", "error", "new_stage")
    return rechecked.filter(F.col("new_stage").isNull()).withColumn("CVV", _cvv_number(F.col("CVV"))).drop(
        *dropped
    ).withColumn("is_luhn_valid", F.lit(True))


def remaining_dead_letters(rechecked: DataFrame) -> DataFrame:
    """Rechecked dead letters that still fail, with their current stage and reason."""
    reason = _safe_reason(_reason(F.col("new_stage")), F.col("Card_Number"), F.col("CVV"))
    return rechecked.filter(F.col("new_stage").isNotNull()).withColumns(
        {"stage": F.col("new_stage"), "error": reason}
    ).drop("new_stage")


def union_rejects(routed: DataFrame) -> DataFrame:
    """All rejected lines as one bag, whatever the stage, with the line text.

    Every check's failures are one branch of the classified table; their bag
    union is the rows with a stage, taken in one pass, duplicates kept.
    """
    return routed.filter(F.col("stage").isNotNull()).select("bucket", "object_name", "line_no", "line", "stage")


def issuer_allowlist(card_rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Card rows whose IssuerName is an allowed issuer key (exact match)."""
    return card_rows.join(allowed_keys(lookups, "issuer", "IssuerName"), "IssuerName", "left_semi").select(
        *card_rows.columns
    )


def card_type_allowlist(card_rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Issuer-approved card rows whose CardType is an allowed type key."""
    issuers, types = allowed_key_tables(lookups)
    approved = card_rows.join(issuers, "IssuerName", "left_semi")
    return approved.join(types, "CardType", "left_semi").select(*card_rows.columns)


def require_fields(card_rows: DataFrame) -> DataFrame:
    """Card rows with non-empty Card_Number, CVV and ExpiryDate."""
    return card_rows.filter(
        _present(F.col("Card_Number")) & _present(F.col("CVV")) & _present(F.col("ExpiryDate"))
    )


def validate_card_numbers(card_rows: DataFrame) -> DataFrame:
    """One row per distinct Card_Number text: digits and status."""
    return (
        card_rows.select("Card_Number")
        .distinct()
        .select(
            "Card_Number",
            card_digits(F.col("Card_Number")).alias("digits"),
            card_number_status(F.col("Card_Number")).alias("status"),
        )
    )


def reader_is_viewer(viewers: DataFrame, reader: Column | str) -> Column:
    """Scalar subquery: whether ``reader`` equals some listed viewer exactly.

    It runs once per query and reaches every task as a single boolean, so the
    masked table is neither joined nor shuffled.
    """
    reader_col = F.lit(reader) if isinstance(reader, str) else reader
    return viewers.agg(
        F.coalesce(F.bool_or(F.col("viewer") == reader_col), F.lit(False)).alias("allowed")
    ).scalar()


def mask_card_number(accepted: DataFrame, viewers: DataFrame, reader: Column | str) -> DataFrame:
    """Accepted rows with Card_Number null unless ``reader`` is a listed viewer."""
    allowed = reader_is_viewer(viewers, reader)
    return accepted.select(
        "bucket",
        "object_name",
        "line_no",
        "transaction_id",
        F.when(allowed, F.col("Card_Number")).alias("Card_Number"),
        "IssuerName",
        "CardType",
    )


def masked_dead_letters(dead: DataFrame, viewers: DataFrame, reader: Column | str) -> DataFrame:
    """Dead-letter rows with Card_Number and CVV hidden from unlisted readers."""
    allowed = reader_is_viewer(viewers, reader)
    return dead.select(
        "bucket",
        "object_name",
        "line_no",
        "stage",
        F.when(allowed, F.col("Card_Number")).alias("Card_Number"),
        F.when(allowed, F.col("CVV")).alias("CVV"),
    )


def card_stage_counts(routed: DataFrame) -> DataFrame:
    """Lines per landing day and outcome ('accepted' for a null stage)."""
    return routed.groupBy(
        F.to_date("landed_at").alias("day"),
        F.coalesce(F.col("stage"), F.lit("accepted")).alias("stage"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def issuer_reject_rates(routed: DataFrame) -> DataFrame:
    """Per issuer as written: lines, accepted and failures per stage.

    Lines that fail to parse are left out, as their issuer field is unreliable.
    """
    parsed = routed.filter(F.col("stage").isNull() | (F.col("stage") != "parse"))
    stages = [s for s in CARD_STAGES if s != "parse"]
    return parsed.groupBy("IssuerName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("stage").isNull()).alias("accepted"),
        *[F.count_if(F.col("stage") == s).alias(s) for s in stages],
    )


def accepted_cards_daily(accepted: DataFrame) -> DataFrame:
    """Per event day, issuer and card type: accepted rows and distinct cards."""
    return accepted.groupBy(
        F.to_date("event_timestamp").alias("day"), "IssuerName", "CardType"
    ).agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_distinct(card_digits(F.col("Card_Number"))).alias("cards"),
    )


def card_holder_name_conflicts(card_rows: DataFrame) -> DataFrame:
    """Cards seen with more than one (first, last) holder name.

    Distinct (card, name) pairs are formed first -- a shuffle on the pair, so a
    heavily used card is spread over many tasks -- and only the distinct names
    of a card, which are the output itself, meet in one row.
    """
    rows = card_rows.select(
        card_digits(F.col("Card_Number")).alias("card"), "First_Name", "Last_Name"
    ).filter(F.length("card") > 0)
    per_pair = rows.groupBy("card", "First_Name", "Last_Name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("card")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.array_sort(
                F.array_distinct(F.collect_list(F.concat_ws(" ", "First_Name", "Last_Name")))
            ).alias("names"),
            F.sum("n").alias("lines"),
        )
        .filter(F.col("pairs") > 1)
        .select("card", "names", "lines")
    )


def card_velocity(accepted: DataFrame, span_seconds: int = 600, threshold: int = 5) -> DataFrame:
    """Accepted rows whose card was used at least ``threshold`` times within
    the closed span [t - span, t] (the row itself and equal times included).

    Each card's rows are cut into time buckets of one span; a row also goes, as
    context, into the next bucket. The count then runs as a range window per
    (card, bucket), so a heavily used card is split over many partitions while
    every row still sees all rows of the previous span.
    """
    span_us = span_seconds * 1_000_000
    rows = accepted.select(
        "bucket", "object_name", "line_no", "transaction_id", "event_timestamp",
        card_digits(F.col("Card_Number")).alias("card"),
        F.unix_micros("event_timestamp").alias("_t"),
    ).filter(F.col("_t").isNotNull())
    w = (
        Window.partitionBy("card", "_b")
        .orderBy("_t")
        .rangeBetween(-span_us, Window.currentRow)
    )
    counted = with_context_copies(rows, "_t", span_us).withColumn("count_in_span", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_own") & (F.col("count_in_span") >= threshold)).select(
        "bucket", "object_name", "line_no", "card", "transaction_id", "event_timestamp", "count_in_span"
    )


def card_reissue_report(accepted: DataFrame) -> DataFrame:
    """Per UTC day and issuer: cards whose expiry date differs from that of
    their previous use, such changes, and changes to a later date.

    Uses whose expiry is not MM/yy are skipped, and equal uses from re-sent
    files count once. A card's uses are compared inside each hour first; only
    the first and last use of an hour and the changes go on to be compared
    along the card's whole history, so a heavily used card is split over many
    tasks.
    """
    expiry = strip_outer(F.col("ExpiryDate"))
    months = F.substring(expiry, 4, 2).cast("int") * 12 + F.substring(expiry, 1, 2).cast("int")
    order = ["event_timestamp", "transaction_id", "expiry", "IssuerName"]
    uses = accepted.filter(expiry.rlike(r"^(0[1-9]|1[0-2])/[0-9]{2}\z")).select(
        card_digits(F.col("Card_Number")).alias("card"), "event_timestamp", "transaction_id",
        months.alias("expiry"), "IssuerName",
    ).distinct()
    in_hour = Window.partitionBy("card", F.date_trunc("hour", "event_timestamp")).orderBy(*order)
    edges = uses.withColumn("_before", F.lag("expiry").over(in_hour)).withColumn("_after", F.lead("expiry").over(in_hour))
    edges = edges.filter("_before is null or _after is null or _before != expiry")
    before = F.coalesce("_before", F.lag("expiry").over(Window.partitionBy("card").orderBy(*order)))
    changes = edges.withColumn("_before", before).filter("_before != expiry")
    return changes.groupBy(F.to_date("event_timestamp").alias("day"), "IssuerName").agg(
        F.count_distinct("card").alias("cards"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("expiry") > F.col("_before")).alias("renewals"),
    )
