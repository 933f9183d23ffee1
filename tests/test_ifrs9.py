"""Staging and ECL formulas on rows built here (values made up for the test)."""

import datetime as dt

import pytest

from hypotheca.plans import ifrs9

SCHEMA = ("cut_off date, loan_identifier string, borrower_identifier string, stage int, pd double, lgd_w double, "
          "current_balance double, deposit_amount double, rate double, years double, payment_type string")


def _row(stage, payment_type, loan="P1"):
    return (dt.date(2026, 9, 30), loan, "B1", stage, 1.10, 10.0, 100000.0, 0.0, 3.6, 20.0, payment_type)


def test_point_ecl_worked_example(spark):
    df = spark.createDataFrame([_row(1, "FRXX", "S1"), _row(3, "FRXX", "S3")], SCHEMA)
    got = {r.loan_identifier: r.ecl for r in ifrs9.point_ecl(df).collect()}
    assert got == {"S1": 110.00, "S3": 10000.00}


@pytest.mark.parametrize("ptype,expected", [("FRXX", 888.62), ("FIXE", 881.59), ("BLLT", 1510.10)])
def test_lifetime_ecl_worked_example(spark, ptype, expected):
    df = spark.createDataFrame([_row(2, ptype)], SCHEMA)
    assert ifrs9.lifetime_ecl(df).collect()[0].ecl == pytest.approx(expected, abs=0.011)


def test_lifetime_ecl_unknown_type_and_edges(spark):
    rows = [_row(2, "XXXX", "unknown"), (dt.date(2026, 9, 30), "zero_rate", "B", 2, 1.1, 10.0, 1000.0, 0.0, 0.0,
                                         5.0, "FRXX"),
            (dt.date(2026, 9, 30), "no_term", "B", 2, 1.1, 10.0, 1000.0, 0.0, 3.0, 0.0, "FRXX")]
    got = {r.loan_identifier: r.ecl for r in ifrs9.lifetime_ecl(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["unknown"] is None
    assert got["zero_rate"] is not None
    assert got["no_term"] == pytest.approx(1.1 / 100 * 0.1 * 1000, abs=0.011)


def test_lifetime_pd_staging_example(spark):
    df = spark.createDataFrame([(0.13, 20.0), (0.30, 20.0), (0.49, 20.0)], "p double, n double")
    got = [round(r[0], 3) for r in df.select(ifrs9.lifetime_pd(df.p, df.n)).collect()]
    assert got == [2.568, 5.832, 9.357]
    assert not got[1] > 3 * got[0]
    assert got[2] > 3 * got[0]


def test_master_scale_edges(spark):
    df = spark.createDataFrame([(0.0099,), (0.01,), (0.04,), (99.99,), (100.0,), (None,)], "pd double")
    cls = [r[0] for r in df.select(ifrs9.rating_class(df.pd, df.pd.isNull())).collect()]
    assert cls == [1, 2, 2, 17, 18, None]
