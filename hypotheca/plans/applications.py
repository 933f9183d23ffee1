"""Credit applications of book B: the period report of new credit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions.parsing import esma_number, parse_amount
from hypotheca.operators.relational import table_latest
from hypotheca.plans import source, tapes
from hypotheca.plans.params import as_date, latest_value, month_end
from hypotheca.sources.tables import Tables


def new_applications(status: DataFrame, parts: DataFrame, records_b: DataFrame, start, end) -> DataFrame:
    """Applications other than for existing parts made (first status) in
    [start, end]: requested credit, latest status, parts booked at the latest
    source load and the borrower's delivered balance at the latest cut-off."""
    latest = source.latest_application_status(status)
    requested = (status.groupBy("loan_number", "application_index")
                 .agg(F.max(F.struct("status_date", "sequence_number", "requested_amount"))
                      ["requested_amount"].alias("_requested_text"),
                      F.min("status_date").alias("application_date")))
    apps = (latest.where(F.col("application_type") != "existing")
            .join(requested, ["loan_number", "application_index"])
            .where(F.col("application_date").between(F.lit(as_date(start)), F.lit(as_date(end)))))
    p = table_latest(parts)
    booked = p.groupBy("loan_number").agg(F.count(F.lit(1)).alias("booked_parts"),
                                          F.max("customer_number").alias("customer_number"))
    d = latest_value(records_b.select("cut_off").distinct(), "cut_off")
    balances = (records_b.where(F.col("cut_off") == F.lit(d)).groupBy("borrower_identifier")
                .agg(F.sum(esma_number("current_balance")).alias("borrower_balance")))
    j = (apps.join(booked, "loan_number", "left")
         .join(balances, F.col("customer_number").cast("string") == F.col("borrower_identifier"), "left"))
    return j.select("loan_number", "application_index", "application_type", "application_date",
                    parse_amount(F.col("_requested_text")).alias("requested_amount"),
                    F.col("status").alias("latest_status"), F.col("status_date").alias("latest_status_date"),
                    F.coalesce(F.col("booked_parts"), F.lit(0)).alias("booked_parts"), "customer_number",
                    "borrower_balance")


def new_applications_report_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Applications of the twelve months up to the latest status date (or a given period)."""
    t = Tables(spark, data_dir)
    e = as_date(end) if end else latest_value(t.application_status, "status_date")
    s = as_date(start) if start else month_end(e, -12) + dt.timedelta(days=1)
    return new_applications(t.application_status, t.source_loan_parts, tapes.book_b_records(t.esma_loans_raw, ["borrower_identifier", "current_balance"]), s, e)
