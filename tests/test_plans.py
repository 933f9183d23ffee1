"""What plans read, what reruns replace, and rules that long histories and scenarios must keep.

All rows below are made up for the tests.
"""

import datetime as dt
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from hypotheca.functions import parsing
from hypotheca.plans import arrears, feeds, macro, quality, risk, tapes
from hypotheca.plans.params import month_end
from hypotheca.sources.tables import ESMA_TIE_ORDER
from tests.compare import assert_same_rows


def columns_read(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {c.split(":")[0] for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in schema.split(",")}


def test_scans_read_only_what_a_job_needs(spark, sf_dir):
    assert columns_read(quality.negative_balances_job(spark, sf_dir)) == {
        "loan_identifier", "current_balance", "deposit_amount", "etl_source_file", "etl_updated"}
    assert columns_read(tapes.active_exposures_job(spark, sf_dir)) == {*tapes.EXPOSURE_TAPE_COLUMNS, "etl_updated"}


@pytest.fixture(scope="module")
def long_history(spark):
    """Forty months of one part that never pays, and one that recovers twice."""
    rows = []
    for k in range(40):
        day = month_end(dt.date(2023, 1, 31), k).strftime("%d-%m-%Y")
        for part, arrears_amount in (("1-1", "900"), ("2-1", "0" if k % 15 == 14 else "50")):
            row = dict.fromkeys(tapes.ECB_COLUMNS, "ND")
            row |= {"pool_cut_off_date": day, "loan_identifier": part, "borrower_identifier": f"b{part}", "account_status": "2",
                    "current_balance": "1000", "retained_amount": "0", "arrears_balance": arrears_amount}
            rows.append((*row.values(), "file", dt.datetime(2026, 1, 1)))
    return spark.createDataFrame(rows, tapes.RAW_TAPE_SCHEMA)


def test_arrears_over_forty_months(spark, long_history, tmp_path):
    long_history.write.parquet(str(tmp_path / "ecb_tape_raw.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ecb_tape_raw AS SELECT * FROM read_parquet('{tmp_path}/ecb_tape_raw.parquet/*.parquet')")
    history = arrears.arrears_history_job(spark, str(tmp_path))
    assert history.where("loan_identifier = '1-1'").agg({"consecutive_months_in_arrears": "max"}).first()[0] == 40
    assert_same_rows(history, con, arrears.ARREARS_HISTORY_SQL)


def test_a_rerun_replaces_its_month_only(spark, long_history, tmp_path):
    stored = tapes.store_book_a_tape(long_history, str(tmp_path))
    assert stored.count() == 80
    assert dict(map(tuple, spark.read.parquet(f"{tmp_path}/dropped_rows").collect())) == {
        "unreadable cut-off": 0, "no exposure": 0, "superseded": 0}
    month = long_history.where("pool_cut_off_date = '31-03-2023' AND loan_identifier = '1-1'")
    stored = tapes.store_book_a_tape(month.replace("1000", "777", ["current_balance"]), str(tmp_path))
    assert stored.count() == 79
    assert [r[0] for r in stored.where("pool_cut_off_date = '2023-03-31'").select("current_balance").collect()] == [777.0]


def test_a_vintage_replaces_itself_only(spark, sf_dir, tmp_path):
    path = str(tmp_path / "features")
    first = macro.macro_scenario_refresh_job(spark, sf_dir, "2026-06-30", path).count()
    macro.macro_scenario_refresh_job(spark, sf_dir, "2026-09-30", path)
    assert macro.macro_scenario_refresh_job(spark, sf_dir, "2026-06-30", path).count() == first > 0
    assert spark.read.parquet(path).select("scenario_date").distinct().count() == 2


def test_scenario_divergence_reports_a_planted_difference(spark):
    parts = spark.createDataFrame([("same", 1.0, 1.0, 1.0), ("other", 1.0, 1.0, 2.5), ("none", None, None, None)],
                                  "loan_identifier string, pd_down double, pd_neu double, pd_up double")
    assert [tuple(r) for r in risk.scenario_divergence(parts).collect()] == [("other", 1.0, 1.0, 2.5)]


def shuffled_columns(df):
    """The columns that each shuffle of the plan deals rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*)\), ", plan)]


def test_a_part_with_its_history_is_shuffled_once(spark, long_history):
    assert shuffled_columns(feeds.with_part_history(tapes.book_a_tape(long_history))) == [{"loan_identifier"}]


def test_the_risk_model_sums_borrowers_once(spark, long_history):
    tape = tapes.book_a_tape(long_history)
    states = spark.createDataFrame([], "pool_cut_off_date date, loan_identifier string, consecutive_months_in_arrears int, months_in_arrears string")
    first = F.col("pool_cut_off_date") == "2023-01-31"
    inputs = risk.model_inputs(tape, states, None, risk.BOOK_A, first)
    assert shuffled_columns(inputs).count({"pool_cut_off_date", "borrower_identifier"}) == 1
    assert {(r.loan_identifier, r.borrower_balance) for r in inputs.collect()} == {("1-1", 1000.0), ("2-1", 1000.0)}


def test_book_a_is_modelled_without_a_shuffle_for_its_states(spark, long_history):
    inputs = risk.model_inputs(tapes.book_a_tape(long_history), None, None, risk.BOOK_A)
    assert {"pool_cut_off_date", "loan_identifier"} not in shuffled_columns(inputs)


def test_dates_of_delivered_texts(spark):
    texts = spark.createDataFrame([("31.01.2024", "2024-01", "2024-01-31"), (" 29/02/2024 ", "2024-13", "2023-02-29"),
                                   ("31-04-2024", "2024-1", "2024-01-31x"), ("31-01-2024\n", "ND,5", None)], "day string, month string, iso string")
    got = texts.select(parsing.day_month_year("day"), parsing.year_month_start("month"), parsing.iso_date("iso")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 29), None, None),
                                       (None, None, None), (None, None, None)]


def test_the_latest_cut_off_reads_each_text_once(spark, long_history):
    assert shuffled_columns(tapes.raw_cut_offs(long_history)) == [{"pool_cut_off_date"}]
    assert tapes.latest_raw_cut_off(long_history) == dt.date(2026, 4, 30)


def test_rows_of_a_cut_off_are_found_by_its_texts(spark):
    texts = ["31.01.2024", "31-01/2024", " 31/01/2024 ", "31-01-2024\n", "2024-01-31", "31-01-20240", "31-12-2024", "ND", None]
    tape = spark.createDataFrame([(t,) for t in texts], "pool_cut_off_date string")
    found = {r[0] for r in tape.where(tapes.delivered_at("2024-01-31")).collect()}
    assert found == {r[0] for r in tape.where(parsing.day_month_year("pool_cut_off_date") == "2024-01-31").collect()} == set(texts[:3])
    assert tape.where(tapes.delivered_at(None)).count() == 0


def test_letters_are_found_in_either_case(spark):
    texts = spark.createDataFrame([("12.5",), ("ND,1",), ("1e5",), ("é",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(parsing.has_letter("t")).collect()] == [False, True, True, False, False, None]


def test_repeated_keys_are_found_without_moving_whole_rows(spark, long_history):
    other = F.when(F.col("loan_identifier") == "1-1", "7").otherwise(F.col("loan_term"))
    tape = long_history.unionByName(long_history).unionByName(long_history.withColumn("loan_term", other).where("loan_identifier = '1-1'"))
    repeated = quality.duplicate_keys(tape)
    assert not any("loan_term" in keys for keys in shuffled_columns(repeated))
    assert {(r.loan_identifier, r.copies, r.versions) for r in repeated.collect()} == {("1-1", 3, 2), ("2-1", 2, 1)}


@pytest.fixture(scope="module")
def book_b_loans(spark):
    """One late part of book B in two months, and one delivery without a readable month."""
    row = dict.fromkeys(["loan_identifier", *ESMA_TIE_ORDER], "ND1") | {
        "loan_identifier": "1-1", "borrower_identifier": "b1", "account_status": "ARRE", "current_balance": "1000", "deposit_amount": "0",
        "arrears_balance": "50", "pool_additional_date": "2020-01-31"}
    files = [f"{'ANNEX2_':_<37}P01_{month}.csv" for month in ("2024_01", "2024_02", "2024_xx")]
    return spark.createDataFrame([(*(row | {"etl_source_file": f}).values(), dt.datetime(2026, 1, 1)) for f in files],
                                 ", ".join(f"{c} string" for c in row) + ", etl_updated timestamp")


def test_book_b_records_are_shuffled_once_for_its_arrears(spark, book_b_loans):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows what is reused only after its run
    try:
        history = arrears.book_b_arrears_history(book_b_loans)
        assert "ReusedExchange" in history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert [(r.pool_cut_off_date, r.consecutive_months_in_arrears) for r in history.orderBy("pool_cut_off_date").collect()] == [
        (dt.date(2024, 1, 31), 1), (dt.date(2024, 2, 29), 2)]
