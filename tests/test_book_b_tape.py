"""Conversion of book B's deliveries on records made up for the test."""

import datetime as dt

from hypotheca.plans import tapes
from hypotheca.sources.tables import ESMA_TIE_ORDER

MARCH = dt.datetime(2026, 4, 2)
COLLATERAL = ["loan_identifier", "property_identifier", "current_valuation_amount", "current_loan_to_value", "occupancy_type",
              "property_type", "original_loan_to_value", "valuation_amount", "valuation_date", "original_valuation_type",
              "current_valuation_type", "current_valuation_date", "type_of_guarantee_provider", "etl_source_file"]


def file_name(kind, pool):
    return f"ANNEX2_{kind}_".ljust(37, "0") + f"{pool}_2026_03.csv"


def loans(spark, *records):
    fields = ["loan_identifier", *ESMA_TIE_ORDER]
    rows = []
    for pool, loaded, known in records:
        row = dict.fromkeys(fields, "ND1") | {"pool_additional_date": "2020-01-31", "etl_source_file": file_name("RREL", pool)} | known
        rows.append((*[row[c] for c in fields], loaded))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in fields) + ", etl_updated timestamp")


def collateral(spark, *records):
    rows = [tuple((dict.fromkeys(COLLATERAL, "ND1") | {"etl_source_file": file_name("RREC", pool)} | known)[c] for c in COLLATERAL)
            for pool, known in records]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLLATERAL)).selectExpr(
        "*", "timestamp'2026-04-02' AS etl_updated")


def test_a_part_in_two_pools_keeps_one_whole_record(spark):
    both = [("P01", MARCH + dt.timedelta(days=1), {"loan_identifier": "x", "current_balance": "100", "primary_income": "ND1"}),
            ("P02", MARCH, {"loan_identifier": "x", "current_balance": "900", "primary_income": "50000"})]
    held = [("P01", {"loan_identifier": "x", "property_identifier": "h1", "valuation_amount": "10"}),
            ("P02", {"loan_identifier": "x", "property_identifier": "h0", "valuation_amount": "20"})]
    for order in (1, -1):
        row, = tapes.esma_to_ecb(loans(spark, *both[::order]), collateral(spark, *held[::order])).collect()
        # The later record has no income, and none is taken from the other pool.
        assert (row.pool_identifier, row.current_balance, row.primary_income) == ("P01", 100.0, None)
        assert (row.property_identifier, row.valuation_amount) == ("h1", 10.0)


def test_properties_are_summed_and_described_by_the_first(spark):
    part = ("P01", MARCH, {"loan_identifier": "x", "interest_rate_type": "FXRL", "current_interest_rate": "2.5",
                           "principal_payment_frequency": "MNTH", "arrears_balance": "4", "number_months_in_arrears": "2"})
    held = [("P01", {"loan_identifier": "x", "property_identifier": "h2", "valuation_amount": "10", "occupancy_type": "TLET"}),
            ("P01", {"loan_identifier": "x", "property_identifier": "h1", "valuation_amount": "20", "occupancy_type": "FOWN"}),
            ("P01", {"loan_identifier": "x", "property_identifier": None, "valuation_amount": "30"})]
    row, = tapes.esma_to_ecb(loans(spark, part), collateral(spark, *held)).collect()
    assert (row.pool_cut_off_date, row.property_identifier, row.valuation_amount, row.occupancy_type) == (dt.date(2026, 3, 31), "h1", 60.0, 1)
    assert (row.interest_rate_type, row.current_interest_rate_margin, row.number_months_in_arrears) == (3, 2.5, None)


def test_parts_without_collateral_or_pool_addition_are_left_out(spark):
    records = [("P01", MARCH, {"loan_identifier": "bare"}), ("P01", MARCH, {"loan_identifier": "undated", "pool_additional_date": "ND1"})]
    assert tapes.esma_to_ecb(loans(spark, *records), collateral(spark, ("P01", {"loan_identifier": "undated"}))).count() == 0


def test_collateral_delivered_for_the_other_book_is_left_out(spark):
    other = {"loan_identifier": "x", "property_identifier": "h0", "valuation_amount": "5", "etl_source_file": "202603_RREC".ljust(17, "0") + "P01.csv"}
    held = collateral(spark, ("P01", other), ("P01", {"loan_identifier": "x", "property_identifier": "h1", "valuation_amount": "10"}))
    row, = tapes.esma_to_ecb(loans(spark, ("P01", MARCH, {"loan_identifier": "x"})), held).collect()
    assert (row.property_identifier, row.valuation_amount) == ("h1", 10.0)
