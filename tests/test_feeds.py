"""The feed layer on a few hand-computed parts. All parts, rates and balances are made up for the test."""

import datetime as dt
import json
import os

import pytest

from hypotheca.plans import feeds, reports

JULY, AUGUST = dt.date(2026, 7, 31), dt.date(2026, 8, 31)
RECORDS = ("book string, loan_identifier string, borrower_identifier string, cut_off date, pool string, account_status string, "
           "payment_type string, mpd double, arrears double, current_balance double, deposit_amount double, rate double, maturity date, "
           "pd double, lgd_w double, undrawn double, rating_class int, gross_balance double")
FORBEARANCE = ("pool_cut_off_date date, loan_identifier string, borrower_identifier string, eligibility_reason string, "
               "forbearance_date date, forbearance_flag string, forborne_exposure decimal(18,2), etl_updated timestamp")


def part(loan, borrower, cut_off, status="1", mpd=0.0, arrears=0.0, pd=0.5, balance=100000.0):
    return ("B", loan, borrower, cut_off, "P01", status, "BLLT", mpd, arrears, balance, 0.0, 3.0, dt.date(2046, 8, 31), pd, 20.0, 1000.0,
            7, balance)


@pytest.fixture(scope="module")
def ecl(spark):
    rows = [part(loan, f"b{loan}", JULY) for loan in ("good", "default", "forborne", "late")] + [
        part("good", "bgood", AUGUST), part("default", "bdefault", AUGUST, status="DFLT", pd=100.0, mpd=4.0),
        part("forborne", "bforborne", AUGUST), part("late", "blate", AUGUST, mpd=2.0, arrears=500.0)]
    register = [(JULY, "forborne", "bforborne", "60 DPD+", None, "Performing", None, None),
                (JULY, "good", "bgood", "60 DPD+", None, None, None, None)]
    return feeds.expected_credit_loss(
        spark.createDataFrame(rows, RECORDS), spark.createDataFrame(register, FORBEARANCE),
        spark.createDataFrame([(JULY, "bgood", "Yes")], "as_of_date date, borrower_identifier string, provided string")).cache()


@pytest.fixture(scope="module")
def finance(spark, ecl):
    entities = spark.createDataFrame([("P01", "B", "subsidiary", "NLD")], "pool_identifier string, book string, legal_entity string, country string")
    return feeds.finance_feed(ecl, "2026-09-30", entities).cache()


def test_stages_and_expected_losses(ecl):
    got = {r.loan_identifier: r for r in ecl.where(f"cut_off = '{AUGUST}'").collect()}
    assert {k: (r.stage, r.reason) for k, r in got.items()} == {
        "good": (1, "Stage 1"), "default": (3, "PD 1 or account arrear"), "forborne": (2, "Forbearance - Performing"),
        "late": (2, "PD change 200% (Methodological change)")}
    # A PD of 0.5 percent is in class 7, with 0.49 percent; LGD is 20 percent.
    assert got["good"].ecl == pytest.approx(0.0049 * 0.2 * 100000)
    assert got["default"].ecl == pytest.approx(0.2 * 100000)
    lifetime = sum((1 - 0.0049) ** k * 0.0049 * 0.2 * 100000 * 1.03 ** -k for k in range(37) if k <= 20)
    assert got["forborne"].ecl == got["late"].ecl == pytest.approx(lifetime, abs=0.01)


def test_finance_feed_reports_the_month_before(finance):
    got = {r.instrument_id: r for r in finance.collect()}
    assert set(got) == {"good", "default", "forborne", "late"}
    row = got["late"]
    assert (row.reportdate, row.calcdate, row.legalentity, row.country) == (dt.date(2026, 9, 30), AUGUST, "subsidiary", "NLD")
    assert (row.pd, row.lgd, row.dpd) == (pytest.approx(0.0049), pytest.approx(0.2), 61.0)
    assert float(row.ecl_off) == pytest.approx(0.0049 * 0.2 * 1000, abs=0.005)


def test_regulatory_feed_dates_and_codes(spark, finance):
    states = spark.createDataFrame([("bdefault", JULY, "default"), ("bdefault", AUGUST, "default"), ("blate", JULY, "2")],
                                   "borrower_identifier string, pool_cut_off_date date, months_in_arrears string")
    got = {r.instrument_id: r for r in feeds.regulatory_feed(finance.unionByName(finance), states).collect()}
    assert len(got) == feeds.regulatory_feed(finance.unionByName(finance), states).count() == 4
    row = got["default"]
    assert (row.dxnpe, row.dxaud, row.ausfl, row.risgr, row.pfsfi, row.tpdfi) == (JULY, JULY, "J", "C", "3292", "2792")
    assert (got["late"].ausfl, got["late"].risgr, got["late"].tpdfi, got["late"].dxnpe) == ("N", "B", "5032", None)
    assert row.ead == 101000.0


def test_key_risk_indicators(spark, finance):
    history = spark.createDataFrame([(AUGUST, "good", "NHG", 90.0), (AUGUST, "default", "Non-NHG", 81.0), (AUGUST, "late", "Non-NHG", 80.0)],
                                    "pool_cut_off_date date, loan_identifier string, segment string, current_loan_to_value double")
    row = feeds.kri_report(feeds.regulatory_feed(finance), history).first()
    assert (row.exposure, row.stage3, row.nhg, row.non_nhg_ltv80) == (404000.0, 101000.0, 101000.0, 101000.0)
    assert (row.stage3_pct, row.nhg_pct) == (25.0, 25.0)


def test_rule_sets_side_by_side(spark, ecl):
    rows = [part("forborne", "x", JULY), part("forborne", "x", AUGUST), part("other", "x", AUGUST, pd=100.0, status="DFLT")]
    original = feeds.original_credit_loss(spark.createDataFrame(rows, RECORDS)).where(f"cut_off = '{AUGUST}'")
    got = {r.loan_identifier: r for r in original.collect()}
    # One part in default puts all parts of its borrower in stage 3, where the whole LGD is lost.
    assert {k: (r.stage, r.ecl) for k, r in got.items()} == {"forborne": (3, 20000.0), "other": (3, 20000.0)}
    row, = feeds.compare_rule_sets(original, ecl.where(f"cut_off = '{AUGUST}' AND loan_identifier = 'forborne'")).collect()
    assert (row.original_stage, row.stage, row.stage_changed) == (3, 2, True)
    assert row.ecl_change == pytest.approx(row.ecl - 20000.0)


def test_risk_of_parts_in_arrears(spark):
    states = spark.createDataFrame([(AUGUST, "a", "1"), (AUGUST, "b", "1"), (AUGUST, "c", "default"), (JULY, "a", "default")],
                                   "pool_cut_off_date date, loan_identifier string, months_in_arrears string")
    parts = spark.createDataFrame([(AUGUST, "a", "NHG", 100.0, 1.0, 10.0), (AUGUST, "b", "Non-NHG", 300.0, 5.0, 30.0),
                                   (AUGUST, "c", "NHG", 50.0, 100.0, 20.0), (AUGUST, "current", "NHG", 50.0, 1.0, 20.0)],
                                  "pool_cut_off_date date, loan_identifier string, segment string, net_balance double, scale_pd double, lgd double")
    got = {(r.segment, r.months_in_arrears): (r.weighted_pd, r.weighted_lgd) for r in reports.arrears_risk(states, parts, AUGUST).collect()}
    assert got == {("NHG", "1"): (1.0, 10.0), ("Non-NHG", "1"): (5.0, 30.0), ("total", "1"): (4.0, 25.0),
                   ("NHG", "default"): (100.0, 20.0), ("total", "default"): (100.0, 20.0)}


def test_the_quarterly_pack_reports_on_both_books(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pack = reports.quarterly_report_pack_job(spark, folder).cache()
    found = {(r.report, r.book) for r in pack.select("report", "book").distinct().collect()}
    assert found == {(report, book) for book in "AB" for report in (
        "key_risk_indicators", "exposure_by_risk_class", "volume_development", "loan_to_income", "ecl_by_stage", "arrears_stats",
        "arrears_risk")}
    # The exposure by risk class adds up to the volume at the cut-off.
    for book in "AB":
        rows = pack.where(f"book = '{book}'").select("report", "cut_off", "row").collect()
        volume, = [json.loads(r.row)["parts"] for r in rows if r.report == "volume_development"
                   and json.loads(r.row)["pool_cut_off_date"] == str(r.cut_off)]
        assert volume == sum(json.loads(r.row)["parts"] for r in rows if r.report == "exposure_by_risk_class")


def test_a_month_knows_what_staging_needs_of_earlier_months(spark):
    months = [dt.date(2026, m, 28) for m in range(1, 6)]
    # The part is off the books in its first month and in its fourth.
    rows = [("1-1", months[0], 4, 100.0, 9.0, 1.0), ("1-1", months[1], 1, 100.0, None, 2.0), ("1-1", months[2], 1, 90.0, 3.0, None),
            ("1-1", months[3], 1, 0.0, 4.0, 5.0), ("1-1", months[4], 2, 80.0, 5.0, 6.0), ("2-1", months[4], 1, 70.0, None, 7.0)]
    tape = spark.createDataFrame(rows, "loan_identifier string, pool_cut_off_date date, account_status int, current_balance double, "
                                       "current_interest_rate double, arrears_balance double")
    got = feeds.with_part_history(tape).orderBy("loan_identifier", "pool_cut_off_date").select(*feeds.PART_HISTORY).collect()
    assert [tuple(r) for r in got] == [(False, 3.0, None), (True, 3.0, None), (False, 3.0, 2.0), (False, 3.0, None), (False, 3.0, None),
                                       (True, None, None)]
