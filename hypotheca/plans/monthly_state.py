"""The state that a month hands on to the next: arrears, default dates and first PDs.

Each month is computed from the stored state of the month before and its own
records, so the monthly run does not read the history of the tapes. The stored
state has two tables by cut-off: ``parts``, with a row for every part ever seen
(those without a record in the month keep their first dates), and ``borrowers``, with
the month in which each was first in default. Running the months in order gives the
states that the whole history gives; running a month again replaces that month only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions.parsing import esma_number
from hypotheca.plans import arrears, ifrs9, tapes
from hypotheca.plans.params import as_date, month_end
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import read_months, replace_months, stored_months
from hypotheca.sources.tables import Tables

CUT_OFF = "pool_cut_off_date"
PARTS = (
    "book string, pool_cut_off_date date, loan_identifier string, borrower_identifier string, has_record boolean, "
    f"state {arrears.STATE_TYPE}, first_cut_off date, initial_pd double")
BORROWERS = "pool_cut_off_date date, borrower_identifier string, first_default_date date"
ARREARS = ["account_status", "total_arrears", "part_arrears", "ratio"]


def month_records(ecb_raw: DataFrame, esma_loans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Both books' records of the months from ``first`` to ``last``, with what the arrears rules read
    (NULL for parts that they leave out) and book B's PD."""
    within = F.col(CUT_OFF).between(F.lit(first), F.lit(last))
    tape = tapes.book_a_tape(ecb_raw, tapes.EXPOSURE_TAPE_COLUMNS).where(within)
    loans = esma_loans.where(tapes.file_cut_off("etl_source_file").between(F.lit(first), F.lit(last)))
    records = tapes.book_b_records(loans, arrears.BOOK_B_COLUMNS + ["number_months_in_arrears"])
    pd = ifrs9.standin_pd(F.col("account_status"), esma_number("number_months_in_arrears"))
    key = [CUT_OFF, "loan_identifier"]
    book_a = tape.select(F.lit("A").alias("book"), *key, "borrower_identifier", F.lit(None).cast("double").alias("pd")).join(
        arrears.arrears_inputs(tape).select(*key, *ARREARS), key, "left")
    book_b = records.select(F.lit("B").alias("book"), F.col("cut_off").alias(CUT_OFF), "loan_identifier", "borrower_identifier",
                            pd.alias("pd")).join(arrears.book_b_arrears_inputs(loans).select(*key, *ARREARS), key, "left")
    return book_a.unionByName(book_b)


def next_parts(records: DataFrame, parts: DataFrame, cut_off: dt.date) -> DataFrame:
    """``parts`` of ``cut_off``, from its records and the parts of the month before."""
    d = F.lit(cut_off)
    now = records.where(F.col(CUT_OFF) == d).withColumn("has_record", F.lit(True))
    before = parts.select("book", "loan_identifier", F.col("borrower_identifier").alias("_borrower"), F.col("state").alias("_state"),
                          F.col("first_cut_off").alias("_first"), F.col("initial_pd").alias("_pd"))
    state = arrears.next_state(F.struct(F.col(CUT_OFF), *ARREARS), F.col("_state"), F.col("book") == "B")
    return now.join(before, ["book", "loan_identifier"], "full").select(
        "book", d.alias(CUT_OFF), "loan_identifier", F.coalesce("borrower_identifier", "_borrower").alias("borrower_identifier"),
        F.coalesce("has_record", F.lit(False)).alias("has_record"), F.when(F.col("has_record"), state).alias("state"),
        F.coalesce("_first", d).alias("first_cut_off"), F.when(F.col("_first").isNull(), F.col("pd")).otherwise(F.col("_pd")).alias("initial_pd"))


def add_month(records: DataFrame, path: str, cut_off: dt.date) -> DataFrame:
    """Store the state of ``cut_off`` at ``path``, from that of the month-end before, and return its rows."""
    spark, d = records.sparkSession, F.lit(cut_off)
    before = F.col(CUT_OFF) == F.lit(month_end(cut_off, -1))

    def stored(table: str, schema: str) -> DataFrame:
        if not stored_months(spark, f"{path}/{table}", CUT_OFF):
            return spark.createDataFrame([], schema)
        return read_months(spark, f"{path}/{table}", schema)
    borrowers = stored("borrowers", BORROWERS).where(before)
    parts = replace_months(next_parts(records, stored("parts", PARTS).where(before), cut_off), f"{path}/parts", CUT_OFF, [cut_off]).where(F.col(CUT_OFF) == d)
    defaults = parts.where("state.label = 'default'").select("borrower_identifier", d.alias("first_default_date"))
    known = borrowers.select("borrower_identifier", "first_default_date").unionByName(defaults)
    known = known.groupBy("borrower_identifier").agg(F.min("first_default_date").alias("first_default_date"))
    borrowers = replace_months(known.select(d.alias(CUT_OFF), "borrower_identifier", "first_default_date"), f"{path}/borrowers",
                               CUT_OFF, [cut_off]).where(F.col(CUT_OFF) == d)
    return parts.where("has_record").join(borrowers.drop(CUT_OFF), "borrower_identifier", "left").select(
        "book", CUT_OFF, "loan_identifier", "borrower_identifier", F.col("state.n").alias("consecutive_months_in_arrears"),
        F.col("state.label").alias("months_in_arrears"), F.col("state.first").alias("first_date_in_arrears"), "first_default_date",
        "first_cut_off", "initial_pd")


def monthly_state_run_job(spark: SparkSession, data_dir: str, cut_off=None, path: str | None = None) -> DataFrame:
    """Add the month of ``cut_off`` (default: the latest delivered) to the state stored at ``path``.

    Months between the last stored one and ``cut_off`` are run first, all delivered
    ones where nothing is stored (as without ``path``). Their records are typed once
    and stored by month, so that each month reads its own."""
    t = Tables(spark, data_dir)
    last = as_date(cut_off) or max(tapes.latest_raw_cut_off(t.ecb_tape_raw), tapes.latest_book_b_cut_off(t.esma_loans_raw))
    path = path or new_work_dir(spark, "monthly_state")
    earlier = [m for m in stored_months(spark, f"{path}/borrowers", CUT_OFF) if m < last]
    first = month_end(earlier[-1], 1) if earlier else min(
        tapes.first_raw_cut_off(t.ecb_tape_raw), tapes.first_book_b_cut_off(t.esma_loans_raw), last)
    records = replace_months(month_records(t.ecb_tape_raw, t.esma_loans_raw, first, last), new_work_dir(spark, "month_records"), CUT_OFF)
    month = first
    while month < last:
        add_month(records, path, month)
        month = month_end(month, 1)
    return add_month(records, path, last)
