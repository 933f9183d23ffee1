"""ECL under the full risk model, the finance and regulatory feeds, the
investor loan tape, key risk indicators and the monthly provision run.

The risk model runs over every cut-off of the history in one plan, or over one
month and each part's first month, whose PD staging compares with; the IFRS 9
steps (rate backfill, initial recognition, staging with reasons, point and
lifetime ECL) are the ones in ``ifrs9`` applied to the model's PD and
scenario-weighted LGD.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.plans import arrears, controls, exposure, ifrs9, macro, risk, tapes
from hypotheca.plans.params import as_date, latest_value, month_end
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import Tables

# ECB payment-type codes to the ESMA codes the ECL schedule reads.
PAYMENT_CODES = {1: "FRXX", 2: "FIXE", 6: "BLLT"}
# Months in arrears to days past due.
DAYS_PER_MONTH_FACTOR = 0.0329
# Days-past-due buckets of the regulatory feed (upper bounds) and their codes.
DPD_BUCKETS = [(30, "3295"), (90, "5032"), (180, "2792"), (365, "2785"), (730, "3280")]
DPD_OVER = "3282"
NEGATIVE_EAD_LGD = 0.05
# Risk drivers of the investor loan tape: as delivered, and from the risk model.
TAPE_DRIVERS = ["purpose", "loan_origination_date", "original_balance", "original_loan_to_value", "valuation_amount",
                "current_valuation_amount", "interest_revision_date_1"]
MODEL_DRIVERS = ["segment", "energy_label", "province_name", "is_bridge", "loan_term", "remaining_term",
                 "current_interest_rate", "current_loan_to_value", "recovery", "rwa"]


class Book(NamedTuple):
    """A book's stored tape and arrears states, its rules, and what finds the energy labels of
    rows of the tape in a register, if the book has one."""
    rules: risk.BookProfile
    tape: DataFrame
    arrears: DataFrame
    labels: Callable[[DataFrame], DataFrame] | None = None


def load_book(t: Tables, book: str) -> Book:
    """Type a book's deliveries and work out its arrears states, both stored for the steps that follow."""
    if book == "A":
        tape = materialize(with_part_history(tapes.book_a_tape(t.ecb_tape_raw, risk.MODEL_TAPE_COLUMNS)), "book_a_tape")
        return Book(risk.BOOK_A, tape, materialize(arrears.arrears_history(tape), "book_a_arrears"))
    tape = materialize(with_part_history(tapes.esma_to_ecb(t.esma_loans_raw, t.esma_collateral_raw)), "book_b_tape")
    return Book(risk.BOOK_B, tape,
                materialize(arrears.book_b_arrears_history(t.esma_loans_raw), "book_b_arrears"),
                lambda rows: controls.energy_label_from_register(
                    rows.select("loan_identifier", F.col("pool_cut_off_date").alias("cut_off")), t.source_collateral))


def load_books(t: Tables) -> dict[str, Book]:
    return {name: load_book(t, name) for name in ("A", "B")}


# What a month's provision needs of the part's other months.
PART_HISTORY = ["is_first_month", "first_known_rate", "arrears_lag_1"]


def with_part_history(tape: DataFrame) -> DataFrame:
    """The tape with ``PART_HISTORY``: whether a row is the part's first active one, the part's
    earliest known rate, and the arrears of its active row before."""
    part = Window.partitionBy("loan_identifier")
    before = part.orderBy("pool_cut_off_date").rowsBetween(Window.unboundedPreceding, -1)
    active = tapes.is_active()
    month, rate = F.col("pool_cut_off_date"), F.col("current_interest_rate")
    return tape.withColumns({
        "is_first_month": active & F.struct(month.alias("m")).eqNullSafe(F.min(F.when(active, F.struct(month.alias("m")))).over(part)),
        "first_known_rate": F.min(F.when(active & rate.isNotNull(), F.struct(month.alias("m"), rate.alias("r")))).over(part)["r"],
        "arrears_lag_1": F.last(F.when(active, F.struct(F.col("arrears_balance").alias("a"))), ignorenulls=True).over(before)["a"]})


# What the provision reads of the model history.
PROVISION_COLUMNS = ["loan_identifier", "borrower_identifier", "pool_cut_off_date", "pool_identifier", "account_status", "payment_type",
                     "number_months_in_arrears", "arrears_balance", "arrears_lag_1", "net_balance", "current_interest_rate",
                     "first_known_rate", "date_of_loan_maturity", "pd_pit", "lgd_weighted", "undrawn", "rating_class", "current_balance"]


def model_history(t: Tables, book: Book, month=None, columns: Sequence[str] | None = None) -> DataFrame:
    """The full risk model of one book at every delivered cut-off, or at the cut-off
    ``month`` and in each part's first month. With ``columns``, no more is stored than
    those and what the provision reads."""
    name = book.rules.book
    rows = None if month is None else F.col("is_first_month") | (F.col("pool_cut_off_date") == F.lit(as_date(month)))
    if book.labels:
        tape, states, labels = book.tape, book.arrears, book.labels(book.tape if rows is None else book.tape.where(rows))
    else:
        keys = ("pool_cut_off_date", "loan_identifier")
        tape = exposure.energy_label_from_property(book.tape, None, *[c for c in book.tape.columns if c not in keys])
        states = labels = None
    r = risk.risk_run(tape, states, labels, t.macro_series, t.model_parameters, t.ff_lookup, None, book.rules,
                      forced=None if name == "A" else t.forced_defaults,
                      with_columns=["date_of_loan_maturity", "number_months_in_arrears", "arrears_balance", "current_balance",
                                    "pool_identifier", *TAPE_DRIVERS, *PART_HISTORY], rows=rows)
    if columns is not None:
        r = r.select(*dict.fromkeys([*PROVISION_COLUMNS, *columns]))
    return materialize(r.withColumn("book", F.lit(name)), f"book_{name.lower()}_risk")


def model_records(history: DataFrame) -> DataFrame:
    """The model history in the shape the IFRS 9 steps read, with each part's
    missing rate backfilled from its earliest known rate."""
    pay = F.create_map(*[x for k, v in PAYMENT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return history.select(
        "book", "loan_identifier", "borrower_identifier", F.col("pool_cut_off_date").alias("cut_off"),
        F.col("pool_identifier").alias("pool"),
        F.when(F.col("account_status") == 3, F.lit("DFLT")).otherwise(F.col("account_status").cast("string"))
        .alias("account_status"),
        F.try_element_at(pay, F.col("payment_type")).alias("payment_type"),
        F.col("number_months_in_arrears").cast("double").alias("mpd"),
        F.col("arrears_balance").alias("arrears"), "arrears_lag_1",
        F.col("net_balance").alias("current_balance"), F.lit(0.0).alias("deposit_amount"),
        F.coalesce(F.col("current_interest_rate"), F.col("first_known_rate")).alias("rate"),
        F.col("date_of_loan_maturity").alias("maturity"),
        F.col("pd_pit").alias("pd"), F.col("lgd_weighted").alias("lgd_w"), "undrawn", "rating_class",
        F.col("current_balance").alias("gross_balance"))


def expected_credit_loss(records: DataFrame, forbearance: DataFrame, insurance: DataFrame) -> DataFrame:
    """ECL per part and cut-off: staging with reasons, then point ECL in
    stages 1 and 3 and discounted lifetime ECL in stage 2."""
    staged = ifrs9.ifrs9_stage_with_reason(records.drop("rating_class"), forbearance, insurance)
    cols = ["book", "cut_off", "loan_identifier", "borrower_identifier", "pool", "stage", "reason", "pd", "p0",
            "rating_class", "lgd_w", "ead", "ecl", "undrawn", "mpd", "maturity", "gross_balance", "payment_type"]
    lgd = F.col("lgd_w") / 100
    s = staged.withColumn("ead", ifrs9.exposure_at_default())
    return s.withColumn("ecl", ifrs9.ecl_column(lgd)).select(*cols)


def original_credit_loss(records: DataFrame) -> DataFrame:
    """ECL per part and cut-off under the original staging rules, which read no register."""
    staged = ifrs9.ifrs9_stage(records.drop("rating_class"))
    s = staged.withColumns({"pd": F.when(F.col("stage") == 3, F.lit(100.0)).otherwise(F.col("p")),
                            "ead": ifrs9.exposure_at_default()})
    return s.withColumn("ecl", ifrs9.ecl_column(F.col("lgd_w") / 100)).select(
        "book", "cut_off", "loan_identifier", "borrower_identifier", "stage", "rating_class", "pd", "p0", "lgd_w", "ead", "ecl")


def finance_feed(ecl: DataFrame, report_date, entities: DataFrame) -> DataFrame:
    """Last month's ECL per instrument, as fractions, with off-balance EAD
    and ECL and days past due. ``calcdate`` is the month-end before the report
    date; ``entities`` names the legal entity that holds each pool."""
    rd = as_date(report_date)
    calc = month_end(rd, -1)
    held = entities.select("book", F.col("pool_identifier").alias("pool"), "legal_entity", "country").distinct()
    e = ecl.where(F.col("cut_off") == F.lit(calc)).join(held, ["book", "pool"], "left")
    lgd = F.when(F.col("ead") < 0, F.lit(NEGATIVE_EAD_LGD)).otherwise(F.col("lgd_w") / 100)
    return e.select(
        F.lit(rd).alias("reportdate"), F.lit(calc).alias("calcdate"), F.col("maturity").alias("maturitydate"),
        F.col("loan_identifier").alias("instrument_id"), F.col("borrower_identifier").alias("user_id"), "book",
        F.col("legal_entity").alias("legalentity"), "country",
        "stage", "reason", F.col("rating_class").alias("currentrating"),
        F.col("ead").alias("onbalance_ead"), F.col("undrawn").alias("offbalance_ead"),
        (F.col("p0") / 100).alias("initialpd"), (F.col("pd") / 100).alias("pd"), lgd.alias("lgd"),
        F.col("ecl").alias("ecl_on"),
        (F.col("pd") / 100 * lgd * F.col("undrawn")).cast("decimal(10,2)").alias("ecl_off"),
        F.round(F.col("mpd") / DAYS_PER_MONTH_FACTOR).alias("dpd"), "gross_balance", "payment_type")


def regulatory_feed(feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Deduplicated finance feed with EAD, total ECL, default dates, ratings
    and regulatory codes per instrument."""
    w = Window.partitionBy("reportdate", "instrument_id").orderBy(
        F.col("onbalance_ead").desc_nulls_last(), F.col("stage").desc_nulls_last(), F.col("user_id").asc_nulls_last())
    f = feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if history is not None:
        dd = arrears.default_dates(history).select(F.col("borrower_identifier").alias("user_id"),
                                                     "first_default_date")
        f = f.join(dd, "user_id", "left")
    else:
        f = f.withColumn("first_default_date", F.lit(None).cast("date"))
    s3 = F.col("stage") == 3
    dpd = F.col("dpd")
    tpd = F.when(dpd.isNull() | (dpd <= 30), F.lit(DPD_BUCKETS[0][1]))
    for bound, code in DPD_BUCKETS[1:]:
        tpd = tpd.when(dpd <= bound, F.lit(code))
    tpd = tpd.otherwise(F.lit(DPD_OVER))
    pd = F.when(s3 & (F.col("pd") < 1), F.lit(1.0)).otherwise(F.col("pd"))
    rating = F.when(s3 & (F.col("pd") < 1), F.lit(18)).otherwise(F.col("currentrating"))
    return f.select(
        "reportdate", "calcdate", "maturitydate", "instrument_id", "user_id", "book", "legalentity", "country",
        "stage", "reason", rating.alias("currentrating"), "onbalance_ead", "offbalance_ead",
        (F.coalesce(F.col("onbalance_ead"), F.lit(0.0)) + F.coalesce(F.col("offbalance_ead"), F.lit(0.0))).alias("ead"),
        "initialpd", pd.alias("pd"), "lgd", "ecl_on", "ecl_off",
        (F.col("ecl_on") + F.coalesce(F.col("ecl_off").cast("double"), F.lit(0.0))).alias("ecl"), "dpd",
        F.when(s3, F.lit("J")).otherwise(F.lit("N")).alias("ausfl"),
        F.when(s3, F.lit("C")).when(F.col("stage") == 2, F.lit("B")).otherwise(F.lit("A")).alias("risgr"),
        F.when(s3, F.lit("1801")).otherwise(F.lit("1808")).alias("imsfi"),
        F.when(s3, F.coalesce(F.col("first_default_date"),
                              F.last_day(F.date_sub(F.col("calcdate"), F.coalesce(dpd, F.lit(0)).cast("int")))))
        .alias("dxaud"),
        F.when(s3, F.col("first_default_date")).alias("dxnpe"),
        F.when(s3, F.lit("3292")).otherwise(F.lit("3293")).alias("pfsfi"),
        tpd.alias("tpdfi"), "gross_balance", "payment_type")


def loan_tape(reg: DataFrame, triggers: DataFrame, history: DataFrame) -> DataFrame:
    """Investor loan tape: feed fields, risk drivers, bullet flag, management stage
    and the macro trigger of the calculation month."""
    drivers = history.select(F.col("pool_cut_off_date").alias("calcdate"), F.col("loan_identifier").alias("instrument_id"),
                             "book", *MODEL_DRIVERS, *TAPE_DRIVERS)
    t = triggers.select(F.col("reference_date").alias("calcdate"), F.col("control_flag").alias("macro_trigger"))
    reg = reg.join(drivers, ["calcdate", "instrument_id", "book"], "left")
    return (reg.join(F.broadcast(t), "calcdate", "left").withColumns({
        "bullet": F.when(F.col("payment_type") == "BLLT", F.lit("bullet")).otherwise(F.lit("non-bullet")),
        "management_stage": F.when(F.col("stage") == 3, F.lit("problem loan"))
        .when((F.col("stage") == 2) & (F.col("dpd") >= 60), F.lit("intensified mgmnt")).otherwise(F.lit("ordinary")),
        "macro_trigger": F.coalesce(F.col("macro_trigger"), F.lit("Normal"))}))


def kri_report(reg: DataFrame, history: DataFrame) -> DataFrame:
    """Exposure on and off balance, ECL, stage-3 exposure, guaranteed (NHG) exposure and
    other exposure with LTV over 80, per book."""
    ltv = history.select(F.col("pool_cut_off_date").alias("calcdate"), F.col("loan_identifier").alias("instrument_id"),
                         "segment", "current_loan_to_value")
    j = reg.join(ltv, ["calcdate", "instrument_id"], "left")
    ead = F.col("ead")
    high = F.col("current_loan_to_value") > 80
    g = j.groupBy("reportdate", "book").agg(
        F.sum(ead).alias("exposure"), F.sum("ecl").alias("ecl"), F.sum(F.when(F.col("stage") == 3, ead)).alias("stage3"),
        F.sum(F.when(F.col("segment") == "NHG", ead)).alias("nhg"),
        F.sum(F.when((F.col("segment") == "Non-NHG") & high, ead)).alias("non_nhg_ltv80"))
    pct = {f"{c}_pct": F.round(F.try_divide(100 * F.col(c), F.col("exposure")), 2)
           for c in ["ecl", "stage3", "nhg", "non_nhg_ltv80"]}
    return g.withColumns(pct)


def compare_rule_sets(original: DataFrame, later: DataFrame) -> DataFrame:
    """Stage and ECL of each part under the original and the later rules."""
    keys = ["book", "cut_off", "loan_identifier"]
    old = original.select(*keys, F.col("stage").alias("original_stage"), F.col("ecl").alias("original_ecl"))
    return later.select(*keys, "stage", "reason", "ecl").join(old, keys, "left").withColumns({
        "stage_changed": ~F.col("stage").eqNullSafe(F.col("original_stage")),
        "ecl_change": F.coalesce(F.col("ecl"), F.lit(0.0)) - F.coalesce(F.col("original_ecl"), F.lit(0.0))})


def stacked(tables: dict[str, DataFrame], name: str, date: str, key: str) -> DataFrame:
    """Results of different columns as one table: the name of each in column ``name``,
    its columns ``date`` and ``key``, and the whole row as JSON."""
    rows = [df.select(F.lit(label).alias(name), date, key,
                      F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
            for label, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- jobs

def model_histories(t: Tables, books: dict[str, Book], month=None, columns: Sequence[str] = ()) -> DataFrame:
    """Both books' model histories with what the provision reads, and further ``columns``."""
    return model_history(t, books["A"], month, columns).unionByName(model_history(t, books["B"], month, columns))


def ecl_of(t: Tables, history: DataFrame) -> DataFrame:
    """ECL per part and cut-off of a model history."""
    return expected_credit_loss(model_records(history), t.forbearance_register,
                                ifrs9.insurance_register(t.insurance_sheets))


def arrears_histories(books: dict[str, Book]) -> DataFrame:
    """Monthly arrears states of both books, for their borrowers' default dates."""
    return books["A"].arrears.unionByName(books["B"].arrears)


def month_feed(t: Tables, history: DataFrame, report_date) -> DataFrame:
    """The finance feed of a report date from a model history that has its month, stored as the regulatory feed reads it too."""
    ecl = ecl_of(t, history).where(F.col("cut_off") == F.lit(month_end(report_date, -1)))
    return finance_feed(materialize(ecl, "ecl_at_cut_off"), report_date, t.pool_entities)


def _report_date(spark, data_dir, report_date):
    if report_date:
        return as_date(report_date)
    t = Tables(spark, data_dir)
    latest = tapes.latest_raw_cut_off(t.ecb_tape_raw)
    return month_end(latest, 1)


def expected_credit_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ecl_of(t, model_histories(t, load_books(t))).select("book", "cut_off", "loan_identifier", "borrower_identifier", "stage",
                                                               "reason", "pd", "lgd_w", "ead", "ecl")


def finance_feed_build_job(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """The feed reported the month after the latest cut-off (or at a given date)."""
    rd = _report_date(spark, data_dir, report_date)
    t = Tables(spark, data_dir)
    return month_feed(t, model_histories(t, load_books(t), month_end(rd, -1)), rd)


def regulatory_feed_build_job(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    rd = _report_date(spark, data_dir, report_date)
    t = Tables(spark, data_dir)
    books = load_books(t)
    return regulatory_feed(month_feed(t, model_histories(t, books, month_end(rd, -1)), rd), arrears_histories(books))


def monthly_loan_tape_build_job(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    rd = _report_date(spark, data_dir, report_date)
    t = Tables(spark, data_dir)
    books = load_books(t)
    hist = model_histories(t, books, month_end(rd, -1), [*MODEL_DRIVERS, *TAPE_DRIVERS])
    reg = regulatory_feed(month_feed(t, hist, rd), arrears_histories(books))
    series = t.macro_series
    return loan_tape(reg, macro.macro_triggers(series, latest_value(series, "scenario_date")), hist)


def kri_report_job(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    rd = _report_date(spark, data_dir, report_date)
    t = Tables(spark, data_dir)
    hist = model_histories(t, load_books(t), month_end(rd, -1), ["segment", "current_loan_to_value"])
    return kri_report(regulatory_feed(month_feed(t, hist, rd)), hist)


def monthly_provision_run_job(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """The month-end run: macro features, both books' tapes, arrears, risk,
    staging and ECL, ending in both feeds of the report date, stacked as (feed,
    report date, instrument, JSON row)."""
    rd = _report_date(spark, data_dir, report_date)
    t = Tables(spark, data_dir)
    books = load_books(t)
    feed = month_feed(t, model_histories(t, books, month_end(rd, -1)), rd)
    return stacked({"finance": feed, "regulatory": regulatory_feed(feed, arrears_histories(books))}, "feed", "reportdate", "instrument_id")


def provision_v2_run_job(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """The provision under the later rule set: both feeds of the report date, and each
    instrument's stage and ECL beside those under the original rules, stacked as
    (section, report date, instrument, JSON row)."""
    rd = _report_date(spark, data_dir, report_date)
    t = Tables(spark, data_dir)
    books = load_books(t)
    month = month_end(rd, -1)
    history = model_histories(t, books, month)
    at = F.col("cut_off") == F.lit(month)
    ecl = materialize(ecl_of(t, history).where(at), "ecl_at_cut_off")
    feed = finance_feed(ecl, rd, t.pool_entities)
    comparison = compare_rule_sets(original_credit_loss(model_records(history)).where(at), ecl).withColumnRenamed(
        "loan_identifier", "instrument_id").withColumn("reportdate", F.lit(rd))
    return stacked({"finance": feed, "regulatory": regulatory_feed(feed, arrears_histories(books)), "comparison": comparison},
                   "section", "reportdate", "instrument_id")


def _book_run(t: Tables, book: str, cut_off) -> DataFrame:
    """One book's month: the risk table and ECL per part, and statistics per segment,
    stacked as (step, cut-off, part or segment, JSON row)."""
    history = model_history(t, load_book(t, book), cut_off)
    d = F.lit(as_date(cut_off))
    parts = history.where(F.col("pool_cut_off_date") == d).select(*risk.RISK_COLUMNS)
    ecl = original_credit_loss(model_records(history)).where(F.col("cut_off") == d)
    statistics = risk.portfolio_stats(parts, t.model_parameters, book)
    keyed = {"risk": (parts, "loan_identifier"), "ecl": (ecl, "loan_identifier"), "statistics": (statistics, "segment")}
    return stacked({step: df.withColumns({"cut_off": d, "key": F.col(key)}) for step, (df, key) in keyed.items()},
                   "step", "cut_off", "key")


def book_a_risk_run_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _book_run(t, "A", cut_off or tapes.latest_raw_cut_off(t.ecb_tape_raw))


def book_b_risk_run_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _book_run(t, "B", cut_off or tapes.latest_book_b_cut_off(t.esma_loans_raw))
