"""Card jobs over a landing-zone folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cards as ops
from tidewater.operators.ingest import ingest_card_rows as parse_card_rows
from tidewater.schemas import CARD_COLUMNS
from tidewater.session import run_folder
from tidewater.sinks.versions import LinkedTables
from tidewater.sources.lookups import lookup_table_load
from tidewater.sources.tables import LandingZone

KEYS = ["bucket", "object_name", "line_no"]


def _lookups(zone: LandingZone) -> DataFrame:
    return lookup_table_load(zone.issuer_flags, zone.card_type_flags)


def routed_lines(zone: LandingZone) -> DataFrame:
    """Every non-header card line with its fields and validation stage."""
    return ops.route_valid_invalid(zone.card_lines, _lookups(zone))


def ingest_card_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Card lines split into their 11 text fields (exactly 11 only)."""
    zone = LandingZone(spark, folder)
    return parse_card_rows(zone.card_lines).select(*KEYS, *CARD_COLUMNS)


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows with card number, CVV and expiry date present."""
    return ops.require_fields(ingest_card_rows(spark, folder))


def issuer_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows whose issuer is allowed."""
    zone = LandingZone(spark, folder)
    return ops.issuer_allowlist(ingest_card_rows(spark, folder), _lookups(zone))


def card_type_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Issuer-approved card rows whose card type is allowed."""
    zone = LandingZone(spark, folder)
    return ops.card_type_allowlist(ingest_card_rows(spark, folder), _lookups(zone))


def route_valid_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Validation stage of every non-header card line (null = accepted)."""
    return routed_lines(LandingZone(spark, folder)).select(*KEYS, "stage")


def accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted card lines in the accepted-table form."""
    return ops.accepted_records(routed_lines(LandingZone(spark, folder))).select(
        *KEYS, *CARD_COLUMNS, "is_luhn_valid"
    )


def dead_letter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected card lines in the dead-letter form."""
    return ops.dead_letter_records(routed_lines(LandingZone(spark, folder))).select(
        *KEYS, *CARD_COLUMNS, "card_valid", "stage", "error"
    )


def union_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """All rejected card lines as one bag with their stage."""
    return ops.union_rejects(routed_lines(LandingZone(spark, folder)))


def validate_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every distinct card number text."""
    return ops.validate_card_numbers(ingest_card_rows(spark, folder))


def mask_card_number(spark: SparkSession, folder: str, reader: Column | str | None = None) -> DataFrame:
    """Accepted cards as ``reader`` (default: the session user) may see them."""
    zone = LandingZone(spark, folder)
    accepted = ops.accepted_records(routed_lines(zone))
    return ops.mask_card_number(accepted, zone.pan_viewers, F.current_user() if reader is None else reader)


def masked_dead_letters(spark: SparkSession, folder: str, reader: Column | str | None = None) -> DataFrame:
    """Dead letters as ``reader`` (default: the session user) may see them."""
    zone = LandingZone(spark, folder)
    dead = ops.dead_letter_records(routed_lines(zone))
    return ops.masked_dead_letters(dead, zone.pan_viewers, F.current_user() if reader is None else reader)


def card_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Card lines per landing day and validation outcome."""
    return ops.card_stage_counts(routed_lines(LandingZone(spark, folder)))


def issuer_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per issuer: lines, accepted and failures per stage."""
    return ops.issuer_reject_rates(routed_lines(LandingZone(spark, folder)))


def card_velocity(spark: SparkSession, folder: str, span_seconds: int = 600, threshold: int = 5) -> DataFrame:
    """Accepted card uses with too many uses of the card in the span before."""
    accepted = ops.accepted_records(routed_lines(LandingZone(spark, folder)))
    return ops.card_velocity(accepted, span_seconds, threshold)


def card_holder_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards seen with more than one holder name."""
    return ops.card_holder_name_conflicts(ingest_card_rows(spark, folder))


def accepted_cards_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows and distinct cards per day, issuer and card type."""
    return ops.accepted_cards_daily(ops.accepted_records(routed_lines(LandingZone(spark, folder))))


def card_reissue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose expiry date changes between uses, landed or archived, per day and issuer."""
    zone = LandingZone(spark, folder)
    lines = zone.card_lines.unionByName(zone.card_archive_lines)
    return ops.card_reissue_report(ops.accepted_records(ops.route_valid_invalid(lines, _lookups(zone))))


def card_validation_backfill(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Revalidate every landed card line and replace both card tables.

    The accepted and dead-letter tables (``LinkedTables`` under ``output``) switch
    together, so they always stem from the same lines and lists. The report shows
    every line's fields as landed, which neither table holds.
    """
    routed = routed_lines(LandingZone(spark, folder))
    store_card_tables(LinkedTables(spark, output or run_folder(spark, "card_validation_backfill")), routed)
    return routed.select(*KEYS, *CARD_COLUMNS, "stage")


def store_card_tables(tables: LinkedTables, routed: DataFrame) -> int:
    """Fill the accepted and the dead-letter table from classified card lines."""
    return tables.write({"accepted": ops.accepted_records(routed), "dead_letter": ops.dead_letter_records(routed)})


def dead_letter_replay(tables: LinkedTables, lookups: DataFrame) -> DataFrame:
    """Check the dead letters again after the allow-lists changed.

    Those that pass now move to the accepted table; the others get their current
    stage and reason. Both tables switch in one step, so a run that is cut short
    moves nothing, and a run without changes writes nothing. Returns the old and
    new stage of every dead letter there was (null: it passes).
    """
    rechecked = ops.recheck_dead_letters(tables.read("dead_letter", tables.newest()), lookups)
    if not rechecked.filter(~F.col("stage").eqNullSafe(F.col("new_stage"))).isEmpty():
        tables.write(
            {"dead_letter": ops.remaining_dead_letters(rechecked)}, {"accepted": ops.released_records(rechecked)}
        )
    return rechecked.select(*KEYS, F.col("stage").alias("old_stage"), "new_stage")
