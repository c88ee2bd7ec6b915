"""Card validation: stages in check order, output forms and masking."""

from __future__ import annotations

import pytest

from tests.lines import line_table
from tidewater.operators import cards as ops
from tidewater.operators.ingest import ingest_card_rows
from tidewater.sources.lookups import lookup_table_load

HEADER = ("transaction_id,event_timestamp,Card_Number,CVV,ExpiryDate,Issued_Date,Credit_Card_Name,"
          "First_Name,Last_Name,IssuerName,CardType")


def card(tid="c1", ts="2024-05-06 08:43:34", number="4111111111111111", cvv="123", issuer="Northbank",
         ctype="Orbis", last="Last"):
    return f"{tid},{ts},{number},{cvv},09/25,06/17,Name,First,{last},{issuer},{ctype}"


@pytest.fixture()
def lookups(spark):
    issuers = spark.createDataFrame(
        [("Northbank", "True"), ("Northbank", "True"), ("Tamsin", "False"), ("Tamsin", "true"),
         ("Aldergate", "False"), (" Brightwater", "TRUE "), ("Quarry", ""), ("Orrin", "no"), ("Vellum", None)],
        "issuer_name string, valid string",
    )
    types = spark.createDataFrame(
        [("Orbis", "True"), ("Northbank", "True"), ("Corvid", "False"), ("Sablepay", "Yes")],
        "card_type string, valid string",
    )
    return lookup_table_load(issuers, types)


def test_lookup_table_load(lookups):
    got = {(r.list_name, r.key_value): r.valid for r in lookups.collect()}
    assert got == {
        ("issuer", "Northbank"): True, ("issuer", "Tamsin"): True, ("issuer", "Aldergate"): False,
        ("issuer", " Brightwater"): True, ("issuer", "Quarry"): False, ("issuer", "Orrin"): False,
        ("issuer", "Vellum"): False, ("card_type", "Orbis"): True, ("card_type", "Northbank"): True,
        ("card_type", "Corvid"): False, ("card_type", "Sablepay"): False,
    }


def routed_stages(spark, lookups, lines):
    table = line_table(spark, {("b", "c.csv"): lines})
    return {r.line_no: r.stage for r in ops.route_valid_invalid(table, lookups).collect()}


def test_first_failure_wins(spark, lookups):
    stages = routed_stages(spark, lookups, [
        HEADER,
        card(),                                            # accepted
        card() + ",12",                                    # parse: 12 fields
        card(issuer="Unlisted", number="79927398710"),     # issuer before luhn
        card(cvv=""),                                      # required
        card(cvv=" "),                                     # present, then type
        card(issuer="northbank"),                          # issuer: case counts
        card(issuer=" Brightwater"),                       # listed with a space
        card(issuer="Aldergate"),                          # flag False
        card(ctype="Corvid"),                              # card_type
        card(ctype="Northbank"),                           # a type named like an issuer
        card(number="12a4"),                               # card_format
        card(number="--"),                                 # card_format
        card(number="79927398710"),                        # luhn
        card(number="4111 1111 1111 1111"),                # spaced: valid
        card(cvv="007"),                                   # accepted, CVV 7
        card(cvv="12a"),                                   # type
        card(ts="2024-13-40 00:00:00"),                    # type
        "",                                                # parse (blank line counts)
        HEADER,                                            # header in the middle: dropped
    ])
    assert stages == {
        2: None, 3: "parse", 4: "issuer", 5: "required", 6: "type", 7: "issuer", 8: None, 9: "issuer",
        10: "card_type", 11: None, 12: "card_format", 13: "card_format", 14: "luhn", 15: None, 16: None,
        17: "type", 18: "type", 19: "parse",
    }


def test_output_forms(spark, lookups):
    table = line_table(spark, {("b", "c.csv"): [
        card(cvv="007", number="4111 1111 1111 1111"),
        card(number="79927398710", cvv="1"),
        card(cvv="a", number="4111111111111111", issuer="Nope"),
        "x,y",
    ]})
    routed = ops.route_valid_invalid(table, lookups)
    accepted = ops.accepted_records(routed).collect()
    assert len(accepted) == 1
    assert accepted[0].CVV == 7 and accepted[0].Card_Number == "4111 1111 1111 1111" and accepted[0].is_luhn_valid
    dead = {r.line_no: r for r in ops.dead_letter_records(routed).collect()}
    assert set(dead) == {2, 3, 4}
    for r in dead.values():
        assert r.card_valid is False and r.error
        for secret in (r.Card_Number, r.CVV):
            if secret:
                assert secret not in r.error
    assert dead[4].stage == "parse" and dead[4].Card_Number is None and dead[4].event_timestamp is None
    assert dead[3].stage == "issuer"
    rejects = ops.union_rejects(routed).collect()
    assert sorted(r.stage for r in rejects) == ["issuer", "luhn", "parse"]


def test_every_line_in_exactly_one_table(spark, lookups):
    lines = [card(tid=f"c{i}", number=["4111111111111111", "79927398710", "x"][i % 3], cvv=["1", "", "12"][i % 2])
             for i in range(30)]
    table = line_table(spark, {("b", "c1.csv"): [HEADER] + lines, ("b", "c1 copy.csv"): lines})
    routed = ops.route_valid_invalid(table, lookups)
    accepted = {(r.object_name, r.line_no) for r in ops.accepted_records(routed).collect()}
    dead = {(r.object_name, r.line_no) for r in ops.dead_letter_records(routed).collect()}
    assert not accepted & dead
    assert len(accepted) + len(dead) == 60


def test_allowlists_never_multiply_rows(spark, lookups):
    table = line_table(spark, {("b", "c.csv"): [card(), card(issuer="Tamsin"), card(ctype="Sablepay")]})
    rows = ingest_card_rows(table)
    assert ops.issuer_allowlist(rows, lookups).count() == 3
    assert ops.card_type_allowlist(rows, lookups).count() == 2


def test_masking(spark, lookups):
    table = line_table(spark, {("b", "c.csv"): [card(), card(number="79927398710", cvv="999")]})
    routed = ops.route_valid_invalid(table, lookups)
    # Made-up viewer identities for the test.
    viewers = spark.createDataFrame([("risk@example.invalid",), ("risk@example.invalid",), ("Ops@example.invalid ",)],
                                    "viewer string")
    accepted = ops.accepted_records(routed)
    dead = ops.dead_letter_records(routed)
    assert ops.mask_card_number(accepted, viewers, "risk@example.invalid").first().Card_Number == "4111111111111111"
    assert ops.mask_card_number(accepted, viewers, "Risk@example.invalid").first().Card_Number is None
    assert ops.mask_card_number(accepted, viewers, "Ops@example.invalid").first().Card_Number is None
    row = ops.masked_dead_letters(dead, viewers, "nobody").first()
    assert row.Card_Number is None and row.CVV is None
    row = ops.masked_dead_letters(dead, viewers, "risk@example.invalid").first()
    assert row.Card_Number == "79927398710" and row.CVV == "999"
    empty = viewers.limit(0)
    assert ops.mask_card_number(accepted, empty, "risk@example.invalid").first().Card_Number is None


def test_velocity_counts_closed_span(spark, lookups):
    times = ["2024-05-06 08:00:00", "2024-05-06 08:05:00", "2024-05-06 08:10:00", "2024-05-06 08:10:00",
             "2024-05-06 08:10:01", "2024-05-06 09:00:00"]
    lines = [card(tid=f"c{i}", ts=t, number="4111 1111 1111 1111" if i % 2 else "4111111111111111")
             for i, t in enumerate(times)]
    table = line_table(spark, {("b", "c.csv"): lines})
    accepted = ops.accepted_records(ops.route_valid_invalid(table, lookups))
    got = {r.line_no: r.count_in_span for r in ops.card_velocity(accepted, 600, 1).collect()}
    assert got == {1: 1, 2: 2, 3: 4, 4: 4, 5: 4, 6: 1}


def test_name_conflicts(spark):
    lines = [card(tid="a", last="Lovelace"), card(tid="b", last="Lovelace"), card(tid="c", number="4111-1111-1111-1111", last="Byron"),
             card(tid="d", number="79927398713", last="Solo")]
    rows = ingest_card_rows(line_table(spark, {("b", "c.csv"): lines}))
    got = [(r.card, list(r.names), r.lines) for r in ops.card_holder_name_conflicts(rows).collect()]
    assert got == [("4111111111111111", ["First Byron", "First Lovelace"], 3)]


def test_reissued_cards_are_counted_once_per_change(spark, lookups):
    def use(tid, ts, expiry, number="4111111111111111"):  # made up for the test
        return card(tid=tid, ts=ts, number=number).replace("09/25", expiry)

    lines = [
        use("a", "2024-05-06 08:00:00", "09/25"), use("b", "2024-05-06 08:10:00", " 09/25 "),
        use("c", "2024-05-06 08:20:00", "09/28"), use("c", "2024-05-06 08:20:00", "09/28", "4111-1111-1111-1111"),
        use("d", "2024-05-06 08:30:00", "2028-09"), use("e", "2024-05-06 08:40:00", "13/30"),
        use("f", "2024-05-07 09:00:00", "09/25"), use("g", "2024-05-07 11:00:00", "09/28"),
        use("h", "2024-05-07 12:00:00", "10/27", "5500005555555559"),
    ]
    routed = ops.route_valid_invalid(line_table(spark, {("b", "1.csv"): lines, ("b", "again.csv"): lines}), lookups)
    got = {(str(r.day), r.IssuerName): (r.cards, r.changes, r.renewals) for r in ops.card_reissue_report(ops.accepted_records(routed)).collect()}
    assert got == {("2024-05-06", "Northbank"): (1, 1, 1), ("2024-05-07", "Northbank"): (1, 2, 1)}
