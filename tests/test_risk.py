"""The risk model against an example worked by hand; all values are made up."""

import datetime as dt

import pytest

from hypotheca.plans import feeds, macro, risk

CUT_OFF = dt.date(2026, 8, 31)
PART = {
    "pool_cut_off_date": CUT_OFF, "loan_identifier": "1-1", "borrower_identifier": "7", "account_status": 1, "payment_type": 1,
    "is_bridge": False, "ltv_class": 4, "dti_class": 2, "oltv_term_class": "80-90", "remaining_term_class": "15-20",
    "employment": 1, "n": 0, "arrears_ratio": 0.0, "arrears_balance": 0.0, "net_balance": 220000.0,
    "borrower_balance": 220000.0, "borrower_valuation": 250000.0, "current_valuation_amount": 250000.0,
    "guaranteed_value": 0.0, "original_balance": 240000.0, "remaining_term": 20, "type_of_guarantee_provider": 1,
    "geographic_region_list": "NLZZZ"}
GRIDS = [("baseline", "4", "2", 0.03), ("interest_only", "80-90", "15-20", 2.0), ("income", "1", None, 1.0),
         ("arrears_floor", "0", None, 0.0)]


def run(spark, part=None, profile=risk.BOOK_A, forced=()):
    rows = {**PART, **(part or {})}
    inputs = spark.createDataFrame([tuple(rows.values())], ", ".join(
        f"{k} {({str: 'string', bool: 'boolean', int: 'int', float: 'double', dt.date: 'date'})[type(v)]}" for k, v in PART.items()))
    grids = spark.createDataFrame([(profile.book, *g) for g in GRIDS],
                                  "book string, grid string, key_1 string, key_2 string, value double")
    labels = spark.createDataFrame([("1-1", "D")], "loan_identifier string, energy_label string")
    features = spark.createDataFrame([("NL", CUT_OFF, d, 0.5, 1.0, 0.04, 1.0, 1.0, 1.0, 1.0) for d in (dt.date(2026, 7, 31), CUT_OFF)],
                                     "country string, scenario_date date, reference_date date, d_ur double, d_ir double, "
                                     "d_hpi double, d_gdp double, d_gdp_down double, d_gdp_neu double, d_gdp_up double")
    values = {"pd_coefficient": {"intercept": 0.0, "d_ur": 0.1, "d_ir": 0.05},
              "lgd_coefficient": {"intercept": 0.0, "d_hpi": 0.5, "d_gdp": 0.01},
              "portfolio": {"cure_rate": 0.3}, "foreclosure": {"discount": 0.25, "surcharge": 0.05},
              "scenario_weight": {"down": 0.25, "neutral": 0.5, "up": 0.25}}
    params = spark.createDataFrame([(profile.book, group, name, v) for group, names in values.items() for name, v in names.items()],
                                   "book string, parameter_set string, parameter_name string, value double")
    hand_set = spark.createDataFrame(list(forced), "person_number bigint, since_date date")
    ff = risk.foreclosure_frequency(inputs, grids, labels, profile, hand_set)
    pd = risk.point_in_time_pd(ff, macro.macro_factors(features, params, profile.book),
                               risk.portfolio_parameters(params, profile.book), profile)
    return risk.risk_table(pd, grids).first()


def test_worked_example(spark):
    r = run(spark)
    assert [r.ff, r.annual_ff, r.pd_factor, r.pd_pit] == pytest.approx([3.34, 0.484117, 1.105171, 0.764332], abs=1e-6)
    assert (r.rating_class, r.scale_pd, r.lookup_missing) == (8, 1.10, False)
    assert [r.hpi_scalar, r.lgd] == pytest.approx([1.030455, 14.745389], abs=1e-6)
    assert [r.recovery, r.loss_1y, r.rwa] == pytest.approx([173657.35, 356.84, 85000], abs=0.01)


def test_edges_of_the_frequency(spark):
    assert run(spark, {"payment_type": 6}).ff == pytest.approx(6.34)  # interest only doubles the baseline
    assert run(spark, {"is_bridge": True}).ff == pytest.approx(0.34)
    missed = run(spark, {"employment": 9})
    assert missed.lookup_missing
    in_default = run(spark, {"account_status": 3, "arrears_ratio": 1.1})
    assert (in_default.pd_pit, in_default.rating_class) == (100.0, 18)


def test_defaults_set_by_hand_count_from_their_date(spark):
    assert not run(spark, profile=risk.BOOK_B).forced_default
    assert run(spark, profile=risk.BOOK_B, forced=[(7, CUT_OFF)]).pd_pit == 100.0
    assert not run(spark, profile=risk.BOOK_B, forced=[(7, dt.date(2026, 9, 30)), (8, CUT_OFF)]).forced_default


def test_each_month_reads_the_vintage_known_then(spark):
    june, september = dt.date(2026, 6, 30), dt.date(2026, 9, 30)
    factors = spark.createDataFrame([(v, m, f"{v.month}") for v in (june, september) for m in (june, CUT_OFF, september)],
                                    "scenario_date date, reference_date date, pd_factor string")
    known = lambda lag: {r.reference_date: r.pd_factor for r in macro.factors_as_known(factors, lag).collect()}
    assert known(0) == {june: "6", CUT_OFF: "6", september: "9"}
    assert known(1) == {june: "6", CUT_OFF: "9", september: "9"}


def test_feed_names_the_legal_entity_of_the_pool(spark):
    ecl = spark.createDataFrame([("B", CUT_OFF, "1-1", "7", "M07", 1, "Stage 1", 1.0, 1.0, 8, 10.0, 50.0, 0.05, 5.0, 0.0, None, 50.0, "FRXX")],
                                "book string, cut_off date, loan_identifier string, borrower_identifier string, pool string, stage int, "
                                "reason string, pd double, p0 double, rating_class int, lgd_w double, ead double, ecl double, "
                                "undrawn double, mpd double, maturity date, gross_balance double, payment_type string")
    entities = spark.createDataFrame([("M07", "B", "subsidiary", "NLD"), ("M07", "A", "parent", "EU")],
                                     "pool_identifier string, book string, legal_entity string, country string")
    r = feeds.finance_feed(ecl, "2026-09-30", entities).collect()
    assert [(x.legalentity, x.country, x.lgd) for x in r] == [("subsidiary", "NLD", 0.1)]
