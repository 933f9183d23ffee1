"""Sensitivity of the provision and the renewal of register months, on rows made up for the tests."""

import datetime as dt

import pytest

from hypotheca.plans import provisions, registers


def test_sensitivity_by_hand(spark):
    staged = spark.createDataFrame(
        [("p1", "b", 1, 1.0, 60.0, 0.0), ("p2", "b", 1, 1.0, 50.0, 10.0), ("p3", "c", 3, 100.0, 100.0, None)],
        "loan_identifier string, borrower_identifier string, stage int, pd double, current_balance double, deposit_amount double"
    ).selectExpr("*", "3.0D AS rate", "10.0D AS years", "'FRXX' AS payment_type")
    valuations = spark.createDataFrame([("p1", 100.0), ("p2", None), ("p3", 50.0)], "loan_identifier string, valuation double")
    scalars = spark.createDataFrame([(0.5, 1.0, 2.0)], "hpi_scalar_down double, hpi_scalar_neu double, hpi_scalar_up double")
    parameters = spark.createDataFrame([(0.5, 0.1, 0.1, 0.25, 0.5, 0.25)], "cure_rate double, sale_discount double, "
                                       "variable_cost double, w_down double, w_neu double, w_up double")
    got = {(r.scenario, r.stage): r for r in provisions.sensitivity(staged, valuations, scalars, parameters).collect()}
    assert len(got) == 8
    # c: 50 of value at 80 % gives 20, 40 and 80 of 100; half of the shortfall is lost.
    assert [got[s, 3].recovery for s in ("down", "neutral", "up")] == pytest.approx([20, 40, 80])
    assert [got[s, 3].ecl for s in ("down", "neutral", "up", "weighted")] == pytest.approx([40, 30, 10, 27.5])
    # b: 100 of value over two parts, which recover 40 of 100 together in the down scenario.
    assert (got["down", 1].parts, got["down", 1].ead, got["down", 1].recovery) == (2, 100.0, pytest.approx(40))
    assert got["down", 1].ecl == pytest.approx(0.18 + 0.12)


REGISTER = ("pool_cut_off_date date, loan_identifier string, borrower_identifier string, eligibility_reason string, "
            "forbearance_date date, forbearance_flag string, forborne_exposure decimal(18,2), etl_updated timestamp")


def test_register_update_replaces_one_month(spark, tmp_path):
    old, month, loaded = dt.date(2026, 8, 31), dt.date(2026, 9, 30), dt.datetime(2026, 10, 2)
    kept = (old, "a", "b", "x", old, "Default", None, loaded)
    register = spark.createDataFrame([kept, kept, (month, "gone", "b", "x", old, "Probation", None, loaded)], REGISTER)
    candidates = spark.createDataFrame([(month, "new", "b", "60 DPD+", None, None, None, loaded)], REGISTER)
    once = registers.update_register(register, candidates, month, str(tmp_path / "one"))
    assert sorted(r.loan_identifier for r in once.collect()) == ["a", "a", "new"]
    again = registers.update_register(once, candidates, month, str(tmp_path / "two"))
    assert sorted(again.collect(), key=str) == sorted(once.collect(), key=str)
    emptied = registers.update_register(once, candidates.limit(0), month, str(tmp_path / "three"))
    assert [r.loan_identifier for r in emptied.collect()] == ["a", "a"]
