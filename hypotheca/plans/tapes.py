"""Loan tapes: typing the delivered text tapes into one canonical layout.

Book A arrives as a text tape in the ECB loan-level layout; book B (and book A
for its last months) as ESMA loan and collateral files whose delivery month
and pool live only in the file name. The jobs here type, clean and deduplicate
them, and convert ESMA records to the ECB layout, so that every later job
reads one schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.functions import codes
from hypotheca.functions.banding import recode
from hypotheca.functions.parsing import (any_esma_date, day_month_year, ecb_date, ecb_number, ecb_text,
                                         esma_number)
from hypotheca.operators.relational import greatest_per_key, latest_per_key
from hypotheca.plans.params import as_date, earliest_value, latest_value
from hypotheca.session import new_work_dir
from hypotheca.sources.files import file_cut_off, file_pool, with_file_period
from hypotheca.sources.sinks import replace_partitions, replace_table
from hypotheca.sources.tables import ECB_TIE_ORDER, ESMA_TIE_ORDER, Tables, up_to_last
from hypotheca.plans.sqltext import (BOOK_A_TAPE_SQL, BOOK_B_RECORDS_SQL, TYPED_ECB_SQL, esma_num, file_cut_off_sql, file_pool_sql, tiebreak,
                                     with_ctes)

# Typed columns of the ECB layout, by type, in the stored order.
ECB_TEXT = ["pool_identifier", "loan_identifier", "borrower_identifier", "property_identifier",
            "geographic_region_list"]
ECB_MONTH_DATES = ["loan_origination_date", "date_of_loan_maturity"]
ECB_DAY_DATES = ["date_last_current", "date_last_in_arrears"]
ECB_INTS = ["loan_term", "payment_type", "repayment_method", "purpose", "account_status",
            "type_of_guarantee_provider", "borrowers_employment_status", "property_type", "construction_year",
            "number_months_in_arrears", "interest_rate_reset_interval"]
ECB_DOUBLES = ["original_balance", "current_balance", "retained_amount", "payment_due", "arrears_balance",
               "primary_income", "secondary_income", "debt_to_income", "current_interest_rate",
               "original_loan_to_value", "current_loan_to_value", "valuation_amount", "current_valuation_amount",
               "debt_service_coverage_ratio"]
ECB_COLUMNS = (["pool_cut_off_date"] + ECB_TEXT + ECB_MONTH_DATES + ECB_DAY_DATES + ["interest_revision_date_1"]
               + ECB_INTS + ECB_DOUBLES)
# The delivered tape is text throughout, but for the load time.
RAW_TAPE_SCHEMA = ", ".join([*(f"{c} string" for c in ECB_COLUMNS), "etl_source_file string", "etl_updated timestamp"])
# What exposures and the arrears state machine need of the tape.
EXPOSURE_TAPE_COLUMNS = ["pool_cut_off_date", "loan_identifier", "borrower_identifier", "account_status",
                         "current_balance", "retained_amount", "arrears_balance"]
# Balances whose no-data code means zero rather than unknown.
ZERO_WHEN_NO_DATA = ("original_balance", "current_balance")


def typed_ecb_columns(raw: DataFrame, columns=ECB_COLUMNS, *as_delivered: str) -> DataFrame:
    """Type fields of the raw ECB text tape; no rows are dropped here."""
    cut = F.trim(F.col("pool_cut_off_date"))
    cols = {"pool_cut_off_date": F.when(F.length(cut) == 10, day_month_year(cut)),
            "_cut_off_ok": F.length(cut) == 10}
    for c in ECB_TEXT + ["interest_revision_date_1"]:
        cols[c] = ecb_text(c)
    for c in ECB_MONTH_DATES:
        cols[c] = ecb_date(c, "ym")
    for c in ECB_DAY_DATES:
        cols[c] = ecb_date(c, "dmy")
    for c in ECB_INTS:
        cols[c] = ecb_number(c, "int")
    for c in ECB_DOUBLES:
        cols[c] = ecb_number(c, "double", 0.0 if c in ZERO_WHEN_NO_DATA else None)
    typed = raw.select(*[cols[k].alias(k) for k in columns], cols["_cut_off_ok"].alias("_cut_off_ok"),
                       "etl_updated", *as_delivered)
    # Months in arrears only count when the arrears amount exceeds five.
    if "number_months_in_arrears" not in columns:
        return typed
    return typed.withColumn(
        "number_months_in_arrears",
        F.when(F.col("arrears_balance") > 5, F.col("number_months_in_arrears")))


def _kept():
    return (F.col("current_balance") > 0) | (F.col("retained_amount") > 0)


def book_a_tape(raw: DataFrame, columns=ECB_COLUMNS, seen: Observation | None = None) -> DataFrame:
    """Book A's clean tape: one typed row per (cut-off, part).

    Rows with an over-long cut-off text are dropped; no-data codes become NULL
    (zero for the two balances); only rows with a positive balance or
    construction deposit stay; of several deliveries of one part-month the
    latest load wins, and of different rows of one load the greatest one. No more
    columns are read, typed and moved than ``columns`` and that comparison need.
    ``seen`` counts the rows read by what becomes of them.
    """
    read = ["pool_cut_off_date", "loan_identifier", *up_to_last(ECB_TIE_ORDER, [*columns, "retained_amount"])]
    typed = typed_ecb_columns(raw, read)
    if seen is not None:
        typed = typed.observe(seen, *[F.count_if(_outcome() == o).alias(o) for o in (UNREADABLE, NO_EXPOSURE, KEPT)])
    typed = typed.where(F.col("_cut_off_ok")).where(_kept()).drop("_cut_off_ok")
    # Dealt by part alone, a part's months stay together: they compress well, and windows over them need no other shuffle.
    return latest_per_key(typed.repartition("loan_identifier"), ["loan_identifier", "pool_cut_off_date"]).select(
        *[c for c in ECB_COLUMNS if c in read])


UNREADABLE, NO_EXPOSURE, SUPERSEDED, KEPT = "unreadable cut-off", "no exposure", "superseded", "kept"


def _outcome() -> Column:
    """What becomes of a typed row before rows of one part and cut-off compete."""
    return (F.when(~F.col("_cut_off_ok") | F.col("pool_cut_off_date").isNull(), UNREADABLE)
            .when(~F.coalesce(_kept(), F.lit(False)), NO_EXPOSURE).otherwise(KEPT))


def tape_load_audit(raw: DataFrame) -> DataFrame:
    """How many rows of each source file were kept or left out, per reason."""
    files = raw.withColumn("etl_source_file", F.coalesce("etl_source_file", F.lit("")))
    read = ["pool_cut_off_date", "loan_identifier", *ECB_TIE_ORDER]
    rows = typed_ecb_columns(files, read, "etl_source_file").withColumn("outcome", _outcome())
    order = [F.col(c).desc_nulls_last() for c in ["etl_updated", *ECB_TIE_ORDER, "etl_source_file"]]
    # Only rows that may be kept compete; the others are counted as they are.
    rival = rows.where(F.col("outcome") == KEPT).withColumn(
        "_place", F.row_number().over(Window.partitionBy("pool_cut_off_date", "loan_identifier").orderBy(*order)))
    outcomes = rows.where(F.col("outcome") != KEPT).select("etl_source_file", "outcome").unionByName(
        rival.select("etl_source_file", F.when(F.col("_place") == 1, KEPT).otherwise(SUPERSEDED).alias("outcome")))
    return outcomes.groupBy("etl_source_file", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


def store_book_a_tape(raw: DataFrame, folder: str) -> DataFrame:
    """Store the typed tape by cut-off below ``folder``, and beside it how many
    rows were left out for which reason, counted while the tape is written;
    returns the stored tape. Rerunning a month replaces that month only."""
    read, written = Observation("rows read"), Observation("rows written")
    tape = book_a_tape(raw, seen=read).observe(written, F.count(F.lit(1)).alias(KEPT))
    stored = replace_partitions(tape, f"{folder}/tape", "pool_cut_off_date")
    counts = read.get | {SUPERSEDED: read.get[KEPT] - written.get[KEPT]}
    left_out = [(reason, counts[reason]) for reason in (UNREADABLE, NO_EXPOSURE, SUPERSEDED)]
    replace_table(raw.sparkSession.createDataFrame(left_out, "reason string, rows bigint"), f"{folder}/dropped_rows")
    return stored


def is_active() -> Column:
    """Whether a row of the tape is on the books, with a balance."""
    return F.coalesce((F.col("account_status") != 4) & (F.col("current_balance") != 0), F.lit(False))


def active_exposures(tape: DataFrame, cut_off=None) -> DataFrame:
    """Parts on the books at the cut-off (every cut-off when ``None``), with
    the balance net of the undrawn construction deposit. Negative balances stay."""
    if cut_off is not None:
        tape = tape.where(F.col("pool_cut_off_date") == F.lit(as_date(cut_off)))
    return (tape.where(is_active())
            .withColumns({"gross_balance": F.col("current_balance"),
                          "deposit": F.coalesce(F.col("retained_amount"), F.lit(0.0))})
            .withColumn("net_balance", F.col("gross_balance") - F.col("deposit")))


ACTIVE_EXPOSURE_COLUMNS = ["pool_cut_off_date", "loan_identifier", "borrower_identifier", "account_status",
                           "gross_balance", "deposit", "net_balance"]


def _records(files: DataFrame, columns, keys: list[str], by_part: bool = True) -> DataFrame:
    """One loan record per key with its file period: the latest load. With
    ``columns``, no more is read and moved than those and the choice need. The
    months of a part stay together, unless ``by_part`` is off."""
    read = ESMA_TIE_ORDER if columns is None else up_to_last(ESMA_TIE_ORDER, [*columns, "etl_source_file"])
    files = files.select("loan_identifier", *read, "etl_updated")
    # The period is read from the file name after the shuffle by part, which then need not carry it.
    recs = latest_per_key(with_file_period(files.repartition("loan_identifier") if by_part else files), keys)
    return recs if columns is None else recs.select(
        "loan_identifier", *columns, "etl_source_file", "etl_updated", "book", "cut_off", "pool")


def book_b_records(esma_loans: DataFrame, columns=None) -> DataFrame:
    """Book B's ESMA loan records: files named ``ANNEX2_...``, with cut-off and
    pool from the name, one record per (part, cut-off). ``columns``: those needed besides."""
    return _records(esma_loans.where(F.col("etl_source_file").startswith("ANNEX2_")), columns, ["loan_identifier", "cut_off"])


def book_a_esma_records(esma_loans: DataFrame, columns=None) -> DataFrame:
    """Book A's ESMA loan records (file names starting with ``YYYYMM``), one per (part, cut-off)."""
    return _records(esma_loans.where(F.col("etl_source_file").rlike("^[0-9]{6}")), columns, ["loan_identifier", "cut_off"])


def arrears_lags(records: DataFrame) -> DataFrame:
    """Arrears one and two deliveries earlier per part, counted in records.

    The window is partitioned by part, so it parallelises over parts and a
    part holds one row per delivered month.
    """
    w = Window.partitionBy("loan_identifier").orderBy("cut_off")
    arrears = esma_number("arrears_balance")
    return (records.select("loan_identifier", "cut_off", arrears.alias("arrears"))
            .withColumns({"arrears_lag_1": F.lag("arrears", 1).over(w),
                          "arrears_lag_2": F.lag("arrears", 2).over(w)}))


CODED_COLUMNS = ["account_status", "payment_type", "purpose", "borrowers_employment_status", "origination_channel"]


def esma_code_translation(records: DataFrame) -> DataFrame:
    """Four-letter ESMA codes to numeric ECB codes for the main categorical fields."""
    return records.select(
        "loan_identifier", "cut_off",
        recode(F.col("borrowers_employment_status"), codes.EMPLOYMENT).alias("employment"),
        recode(F.col("purpose"), codes.PURPOSE).alias("purpose"),
        recode(F.col("payment_type"), codes.PAYMENT_TYPE).alias("payment_type"),
        F.when(F.col("payment_type") == codes.BULLET_CODE, F.lit(1)).otherwise(F.lit(2)).alias("repayment_method"),
        recode(F.col("account_status"), codes.ACCOUNT_STATUS).alias("account_status"),
        recode(F.col("origination_channel"), codes.CHANNEL).alias("origination_channel"))


ASSEMBLY_COLUMNS = ["cut_off", "pool", "loan_identifier", "property_identifier", "borrower_identifier",
                    "current_balance", "account_status", "payment_type", "current_valuation_amount",
                    "current_loan_to_value", "type_of_guarantee_provider"]


def esma_loan_records(esma_loans: DataFrame, columns=None, by_part: bool = False) -> DataFrame:
    """All ESMA loan records with file period, latest per (part, cut-off, pool)."""
    return _records(esma_loans, columns, ["loan_identifier", "cut_off", "pool"], by_part)


def esma_collateral_records(esma_collateral: DataFrame, *dealt_by: str) -> DataFrame:
    """ESMA collateral records with file period; identical rows count once. The shuffle
    that finds them serves what follows when it is by the same keys, ``dealt_by``."""
    if dealt_by:
        return with_file_period(esma_collateral.repartition(*dealt_by).distinct())
    return with_file_period(esma_collateral).repartition("loan_identifier", "cut_off", "pool").distinct()


def esma_tape_assembly(esma_loans: DataFrame, esma_collateral: DataFrame, full: bool = False) -> DataFrame:
    """Loan and collateral records of the same delivery, one row per part and
    property. A part without collateral is dropped; two properties give two
    rows. Values stay text."""
    assembled = ["borrower_identifier", "current_balance", "account_status", "payment_type"]
    loans = esma_loan_records(esma_loans, None if full else assembled)
    coll = esma_collateral_records(esma_collateral).select(
        "loan_identifier", "cut_off", "pool", "property_identifier", "current_valuation_amount",
        "current_loan_to_value", "type_of_guarantee_provider", *(
            ["occupancy_type", "property_type", "original_loan_to_value", "valuation_amount", "valuation_date",
             "original_valuation_type", "current_valuation_type", "current_valuation_date"] if full else []))
    joined = loans.join(coll, ["loan_identifier", "cut_off", "pool"], "inner")
    return joined if full else joined.select(*ASSEMBLY_COLUMNS)


# What book B's tape holds beyond the ECB layout that the risk model reads.
BOOK_B_EXTRA_COLUMNS = ["origination_channel", "interest_rate_type", "current_interest_rate_margin", "principal_payment_frequency",
                        "income_verification_for_primary_income", "income_verification_for_secondary_income", "redemption_date",
                        "occupancy_type", "original_valuation_type", "valuation_date", "current_valuation_type",
                        "current_valuation_date"]
PROPERTY_CODES = {"property_type": codes.PROPERTY_TYPE, "type_of_guarantee_provider": codes.GUARANTOR,
                  "occupancy_type": codes.OCCUPANCY, "original_valuation_type": codes.VALUATION_METHOD,
                  "current_valuation_type": codes.VALUATION_METHOD}


def collateral_per_part(esma_collateral: DataFrame) -> DataFrame:
    """Typed collateral of each part in each delivery: valuations are summed, the
    highest loan-to-values kept, and codes and dates are those of the property with
    the lowest identifier."""
    dates = ["valuation_date", "current_valuation_date"]
    described = [*PROPERTY_CODES, *dates]
    rows = esma_collateral_records(esma_collateral, "loan_identifier").select(
        "loan_identifier", "cut_off", "pool", "property_identifier",
        *[esma_number(c).alias(c) for c in ("valuation_amount", "current_valuation_amount", "original_loan_to_value",
                                            "current_loan_to_value")],
        *[recode(F.col(c), code_list).alias(c) for c, code_list in PROPERTY_CODES.items()],
        *[any_esma_date(c).alias(c) for c in dates])
    first = F.min(F.struct(F.col("property_identifier").isNull(), "property_identifier", *described)).alias("_first")
    return rows.groupBy("loan_identifier", "cut_off", "pool").agg(
        first, F.sum("valuation_amount").alias("valuation_amount"),
        F.sum("current_valuation_amount").alias("current_valuation_amount"),
        F.max("original_loan_to_value").alias("original_loan_to_value"),
        F.max("current_loan_to_value").alias("current_loan_to_value")).select(
        "*", *[F.col(f"_first.{c}").alias(c) for c in ["property_identifier", *described]]).drop("_first")


def esma_to_ecb(esma_loans: DataFrame, esma_collateral: DataFrame) -> DataFrame:
    """Convert book B's ESMA deliveries to the typed ECB layout of book A, with the
    other fields of the delivery behind it.

    One row per (cut-off, part), from one loan record and the collateral delivered with
    it: of a part in several pools, the record loaded last counts. Records without
    collateral or a pool-addition date are dropped."""
    of_book_b = F.col("etl_source_file").startswith("ANNEX2_")
    loans = esma_loan_records(esma_loans.where(of_book_b), by_part=True).where(any_esma_date("pool_additional_date").isNotNull())
    # A part has one delivery a month and pool, so they fit one map; then everything here needs each table dealt once, by part.
    delivery = F.struct("cut_off", "pool")
    collateral = collateral_per_part(esma_collateral.where(of_book_b)).where(F.col("cut_off").isNotNull() & F.col("pool").isNotNull())
    held = [c for c in collateral.columns if c not in ("loan_identifier", "cut_off", "pool")]
    per_part = collateral.groupBy("loan_identifier").agg(
        F.map_from_entries(F.collect_list(F.struct(delivery.alias("delivery"), F.struct(*held).alias("held")))).alias("_collateral"))
    delivered = (loans.join(per_part, "loan_identifier").withColumn("_held", F.try_element_at("_collateral", delivery))
                 .where(F.col("_held").isNotNull()).select(*loans.columns, "_held.*"))
    rate, arrears = esma_number("current_interest_rate"), esma_number("arrears_balance")
    converted = {
        "pool_cut_off_date": F.col("cut_off"), "pool_identifier": F.col("pool"),
        "geographic_region_list": F.lit(codes.REGION),
        "date_last_current": F.lit(None).cast("date"), "construction_year": F.lit(None).cast("int"),
        "debt_service_coverage_ratio": F.lit(None).cast("double"),
        "interest_revision_date_1": F.date_format(any_esma_date("interest_revision_date_1"), "yyyy-MM"),
        "repayment_method": F.when(F.col("payment_type") == codes.BULLET_CODE, 1).otherwise(2),
        # Months in arrears only count when the arrears amount exceeds five.
        "number_months_in_arrears": F.when(arrears > 5, esma_number("number_months_in_arrears", "int")),
        "current_balance": F.coalesce(esma_number("current_balance"), F.lit(0.0)),
        "retained_amount": esma_number("deposit_amount"),
        "current_interest_rate_margin": F.when(F.col("interest_rate_type").isin(codes.FIXED_RATE_TYPES), rate)
        .when(F.col("interest_rate_type").isin(codes.MARGIN_RATE_TYPES), esma_number("current_interest_rate_margin"))}
    for c in ("loan_origination_date", "date_of_loan_maturity", "date_last_in_arrears", "redemption_date"):
        converted[c] = any_esma_date(c)
    for c in ("loan_term", "interest_rate_reset_interval"):
        converted[c] = esma_number(c, "int")
    for c in ("original_balance", "payment_due", "arrears_balance", "primary_income", "secondary_income", "debt_to_income",
              "current_interest_rate"):
        converted[c] = esma_number(c)
    for c, code_list in {"payment_type": codes.PAYMENT_TYPE, "purpose": codes.PURPOSE, "account_status": codes.ACCOUNT_STATUS,
                         "borrowers_employment_status": codes.EMPLOYMENT, "origination_channel": codes.CHANNEL,
                         "interest_rate_type": codes.RATE_TYPE, "principal_payment_frequency": codes.FREQUENCY,
                         "income_verification_for_primary_income": codes.INCOME_VERIFICATION,
                         "income_verification_for_secondary_income": codes.INCOME_VERIFICATION}.items():
        converted[c] = recode(F.col(c), code_list)
    columns = [*ECB_COLUMNS, *BOOK_B_EXTRA_COLUMNS]
    # Records of one part and month differ in their pool, so in their file: load time and file put them in order.
    typed = delivered.select("etl_updated", "etl_source_file", *[converted.get(c, F.col(c)).alias(c) for c in columns])
    return greatest_per_key(typed, ["loan_identifier", "pool_cut_off_date"],
                            [F.col("etl_updated"), F.col("etl_source_file")]).select(*columns)


def book_a_esma_tape(esma_loans: DataFrame, esma_collateral: DataFrame, *as_delivered: str) -> DataFrame:
    """Book A's ESMA deliveries in the ECB layout, one row per part and property.

    Records without a readable pool-addition date are dropped. The balance is net of
    the construction deposit, loan-to-values become percent and days in arrears
    months; text that does not read as its column's type or code gives NULL."""
    t = esma_tape_assembly(esma_loans, esma_collateral, full=True).where(
        (F.col("book") == "A") & day_month_year("pool_additional_date").isNotNull())
    deposit = F.coalesce(esma_number("deposit_amount"), F.lit(0.0))
    arrears = esma_number("arrears_balance")
    rate = esma_number("current_interest_rate")
    margin = (F.when(F.col("interest_rate_type").isin(codes.FIXED_RATE_TYPES), F.coalesce(rate, F.lit(0.0)))
              .when(~F.col("interest_rate_type").eqNullSafe("OTHR"), esma_number("current_interest_rate_margin")))
    months = F.floor(esma_number("number_months_in_arrears") / 30 + 0.5).cast("int")

    def coded(name: str, code_list: dict) -> Column:
        return recode(F.col(name), code_list).alias(name)

    def number(name: str, dtype: str = "double") -> Column:
        return esma_number(name, dtype).alias(name)

    def day(name: str) -> Column:
        return day_month_year(name).alias(name)
    return t.select(
        F.col("cut_off").alias("pool_cut_off_date"), F.col("pool").alias("pool_identifier"), "loan_identifier",
        "borrower_identifier", "property_identifier",
        coded("borrowers_employment_status", codes.EMPLOYMENT), number("primary_income"),
        coded("income_verification_for_primary_income", codes.INCOME_VERIFICATION), number("secondary_income"),
        coded("income_verification_for_secondary_income", codes.INCOME_VERIFICATION),
        day("loan_origination_date"), day("date_of_loan_maturity"), number("loan_term", "int"),
        coded("origination_channel", codes.CHANNEL), coded("purpose", codes.PURPOSE),
        F.coalesce(esma_number("original_balance"), F.lit(0.0)).alias("original_balance"),
        (F.coalesce(esma_number("current_balance"), F.lit(0.0)) - deposit).alias("current_balance"),
        F.nullif(deposit, F.lit(0.0)).alias("retained_amount"),
        F.when(F.col("payment_type") == codes.BULLET_CODE, 1).otherwise(2).alias("repayment_method"),
        coded("payment_type", codes.PAYMENT_TYPE), coded("principal_payment_frequency", codes.FREQUENCY),
        number("payment_due"), number("debt_to_income"), coded("type_of_guarantee_provider", codes.GUARANTOR),
        coded("interest_rate_type", codes.RATE_TYPE), rate.alias("current_interest_rate"),
        margin.alias("current_interest_rate_margin"), number("interest_rate_reset_interval", "int"),
        F.date_format(day_month_year("interest_revision_date_1"), "yyyy-MM").alias("interest_revision_date_1"),
        coded("occupancy_type", codes.OCCUPANCY), coded("property_type", codes.PROPERTY_TYPE),
        (esma_number("original_loan_to_value") * 100).alias("original_loan_to_value"), number("valuation_amount"),
        coded("original_valuation_type", codes.VALUATION_METHOD), day("valuation_date"),
        (esma_number("current_loan_to_value") * 100).alias("current_loan_to_value"), number("current_valuation_amount"),
        coded("current_valuation_type", codes.VALUATION_METHOD), day("current_valuation_date"),
        coded("account_status", codes.ACCOUNT_STATUS), day("date_last_in_arrears"), arrears.alias("arrears_balance"),
        F.when(arrears > 5, months).alias("number_months_in_arrears"), day("redemption_date"), *as_delivered)


# ---------------------------------------------------------------- jobs

def book_a_tape_load_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load every delivered cut-off of book A's text tape into the stored typed
    tape below ``folder`` (default: a new one)."""
    raw = spark.read.schema(RAW_TAPE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/ecb_tape_raw.parquet")
    return store_book_a_tape(raw, folder or new_work_dir(spark, "book_a_tape"))


def tape_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tape_load_audit(Tables(spark, data_dir).ecb_tape_raw)


def book_b_tape_load_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Book B's ESMA deliveries converted to the typed ECB layout and stored per
    cut-off at ``path`` (default: a new table)."""
    t = Tables(spark, data_dir)
    return replace_partitions(esma_to_ecb(t.esma_loans_raw, t.esma_collateral_raw),
                              path or new_work_dir(spark, "book_b_tape"), "pool_cut_off_date")


def book_a_esma_tape_load_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Book A's ESMA deliveries in the ECB layout, stored per cut-off at ``path``
    (default: a new table); a rerun replaces the delivered months only."""
    t = Tables(spark, data_dir)
    return replace_partitions(book_a_esma_tape(t.esma_loans_raw, t.esma_collateral_raw),
                              path or new_work_dir(spark, "book_a_esma_tape"), "pool_cut_off_date")


def _book_b_cut_offs(esma_loans: DataFrame) -> DataFrame:
    """Book B's delivery months, read from the distinct file names only."""
    names = esma_loans.where(F.col("etl_source_file").startswith("ANNEX2_")).select("etl_source_file").distinct()
    return names.select(file_cut_off("etl_source_file").alias("cut_off"))


def latest_book_b_cut_off(esma_loans: DataFrame):
    return latest_value(_book_b_cut_offs(esma_loans), "cut_off")


def first_book_b_cut_off(esma_loans: DataFrame):
    return earliest_value(_book_b_cut_offs(esma_loans), "cut_off")


def raw_cut_offs(raw: DataFrame) -> DataFrame:
    """The cut-offs of the raw text tape; each distinct text is read as a date once."""
    return raw.select("pool_cut_off_date").distinct().select(day_month_year("pool_cut_off_date").alias("cut_off"))


def delivered_at(cut_off) -> Column:
    """Whether a row of the raw text tape is of the cut-off. The few texts that read as its
    date are compared, so that no date is parsed for the rows of other months."""
    d = as_date(cut_off)
    texts = [f"{d.day:02}{a}{d.month:02}{b}{d.year:04}" for a in "./-" for b in "./-"] if d else []
    return F.trim("pool_cut_off_date").isin(texts)


def latest_raw_cut_off(raw: DataFrame):
    """The latest cut-off delivered in the raw text tape (a one-column scan)."""
    return latest_value(raw_cut_offs(raw), "cut_off")


def first_raw_cut_off(raw: DataFrame):
    """The earliest cut-off delivered in the raw text tape."""
    return earliest_value(raw_cut_offs(raw), "cut_off")


def active_exposures_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Book A exposures at a cut-off (default: the latest delivered)."""
    raw = Tables(spark, data_dir).ecb_tape_raw
    tape = book_a_tape(raw, EXPOSURE_TAPE_COLUMNS)
    d = cut_off or latest_raw_cut_off(raw)
    return active_exposures(tape, d).select(*ACTIVE_EXPOSURE_COLUMNS)


def arrears_lags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrears_lags(book_b_records(Tables(spark, data_dir).esma_loans_raw, ["arrears_balance"]))


def esma_code_translation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return esma_code_translation(book_b_records(Tables(spark, data_dir).esma_loans_raw, CODED_COLUMNS))


def esma_tape_assembly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return esma_tape_assembly(t.esma_loans_raw, t.esma_collateral_raw)


def file_period_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book, kind, pool and month-end of every distinct ESMA source file."""
    from hypotheca.sources.files import file_book, file_kind
    t = Tables(spark, data_dir)
    names = (t.esma_loans_raw.select("etl_source_file")
             .unionByName(t.esma_collateral_raw.select("etl_source_file")).distinct())
    return names.select("etl_source_file", file_book("etl_source_file").alias("book"),
                        file_kind("etl_source_file").alias("file_kind"),
                        file_pool("etl_source_file").alias("pool"),
                        file_cut_off("etl_source_file").alias("cut_off"))


# ---------------------------------------------------------------- reference SQL

# What became of every raw row, per source file.
TAPE_LOAD_AUDIT_SQL = f"""
SELECT etl_source_file, outcome, count(*) AS row_count FROM (
  SELECT etl_source_file, CASE WHEN outcome = 'kept' AND place > 1 THEN 'superseded' ELSE outcome END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY pool_cut_off_date, loan_identifier, outcome
                                     ORDER BY etl_updated DESC, {tiebreak(ECB_TIE_ORDER)}, etl_source_file DESC) AS place
        FROM (SELECT *, CASE WHEN NOT cut_off_ok OR pool_cut_off_date IS NULL THEN 'unreadable cut-off'
                             WHEN coalesce(current_balance > 0 OR retained_amount > 0, false) THEN 'kept'
                             ELSE 'no exposure' END AS outcome
              FROM ({TYPED_ECB_SQL}))))
GROUP BY ALL
"""

# Book A exposures on the books at the latest cut-off.
ACTIVE_EXPOSURES_SQL = with_ctes("""
SELECT pool_cut_off_date, loan_identifier, borrower_identifier, account_status,
       current_balance AS gross_balance, coalesce(retained_amount, 0) AS deposit,
       current_balance - coalesce(retained_amount, 0) AS net_balance
FROM tape
WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)
  AND account_status IS NOT NULL AND account_status <> 4 AND current_balance <> 0
""", tape=BOOK_A_TAPE_SQL)

# Arrears one and two deliveries earlier per book B part.
ARREARS_LAGS_SQL = with_ctes(f"""
SELECT loan_identifier, cut_off, arrears,
       lag(arrears, 1) OVER (PARTITION BY loan_identifier ORDER BY cut_off) AS arrears_lag_1,
       lag(arrears, 2) OVER (PARTITION BY loan_identifier ORDER BY cut_off) AS arrears_lag_2
FROM (SELECT loan_identifier, cut_off, {esma_num('arrears_balance')} AS arrears FROM recs)
""", recs=BOOK_B_RECORDS_SQL)

# Month-end and pool of every ESMA source file.
FILE_PERIOD_PARSE_SQL = """
SELECT etl_source_file,
  CASE WHEN starts_with(etl_source_file, 'ANNEX2_') THEN 'B'
       WHEN regexp_matches(etl_source_file, '^[0-9]{6}') THEN 'A' END AS book,
  CASE WHEN contains(etl_source_file, 'RREL') THEN 'loans'
       WHEN contains(etl_source_file, 'RREC') THEN 'collateral' END AS file_kind,
  CASE WHEN starts_with(etl_source_file, 'ANNEX2_') THEN substr(etl_source_file, 38, 3)
       WHEN regexp_matches(etl_source_file, '^[0-9]{6}') THEN substr(etl_source_file, 18, 3) END AS pool,
  CASE WHEN starts_with(etl_source_file, 'ANNEX2_')
         THEN last_day(CAST(try_strptime(substr(etl_source_file, 42, 7), '%Y_%m') AS DATE))
       WHEN regexp_matches(etl_source_file, '^[0-9]{6}')
         THEN last_day(CAST(try_strptime(substr(etl_source_file, 1, 6), '%Y%m') AS DATE)) END AS cut_off
FROM (SELECT etl_source_file FROM esma_loans_raw UNION SELECT etl_source_file FROM esma_collateral_raw)
"""


def _case_map(col: str, mapping) -> str:
    return "CASE " + col + " " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items()) + " END"


# Numeric ECB codes of book B's categorical fields.
ESMA_CODE_TRANSLATION_SQL = with_ctes(f"""
SELECT loan_identifier, cut_off,
  {_case_map('borrowers_employment_status', codes.EMPLOYMENT)} AS employment,
  {_case_map('purpose', codes.PURPOSE)} AS purpose,
  {_case_map('payment_type', codes.PAYMENT_TYPE)} AS payment_type,
  CASE WHEN payment_type = 'BLLT' THEN 1 ELSE 2 END AS repayment_method,
  {_case_map('account_status', codes.ACCOUNT_STATUS)} AS account_status,
  {_case_map('origination_channel', codes.CHANNEL)} AS origination_channel
FROM recs
""", recs=BOOK_B_RECORDS_SQL)

_DELIVERED_SQL = f"""
WITH loans AS (
  SELECT *, {file_cut_off_sql()} AS cut_off, {file_pool_sql()} AS pool,
         CASE WHEN starts_with(etl_source_file, 'ANNEX2_') THEN 'B'
              WHEN regexp_matches(etl_source_file, '^[0-9]{{6}}') THEN 'A' END AS book
  FROM esma_loans_raw),
rl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_identifier, cut_off, pool
                                 ORDER BY etl_updated DESC, {tiebreak(ESMA_TIE_ORDER)}) AS rn
    FROM loans) WHERE rn = 1),
coll AS (SELECT DISTINCT *, {file_cut_off_sql()} AS cut_off, {file_pool_sql()} AS pool FROM esma_collateral_raw)
"""

# Loan and collateral records of the same delivery, one row per part and property.
ESMA_TAPE_ASSEMBLY_SQL = _DELIVERED_SQL + """
SELECT rl.cut_off, rl.pool, rl.loan_identifier, c.property_identifier, rl.borrower_identifier, rl.current_balance,
       rl.account_status, rl.payment_type, c.current_valuation_amount, c.current_loan_to_value,
       c.type_of_guarantee_provider
FROM rl JOIN coll c ON rl.loan_identifier = c.loan_identifier AND rl.cut_off = c.cut_off AND rl.pool = c.pool
"""


def _coded_sql(c: str, code_list: dict) -> str:
    return f"CASE {c} {' '.join(f"WHEN '{k}' THEN {v}" for k, v in code_list.items())} END AS {c}"


def _day_sql(c: str) -> str:
    return f"CAST(try_strptime(trim({c}), '%d-%m-%Y') AS DATE)"


_PLAIN_NUMBERS = ["primary_income", "secondary_income", "payment_due", "debt_to_income", "current_interest_rate",
                  "valuation_amount", "current_valuation_amount", "arrears_balance"]
_DAYS = ["loan_origination_date", "date_of_loan_maturity", "valuation_date", "current_valuation_date",
         "date_last_in_arrears", "redemption_date"]
_CODED = {"borrowers_employment_status": codes.EMPLOYMENT, "origination_channel": codes.CHANNEL, "purpose": codes.PURPOSE,
          "income_verification_for_primary_income": codes.INCOME_VERIFICATION,
          "income_verification_for_secondary_income": codes.INCOME_VERIFICATION, "payment_type": codes.PAYMENT_TYPE,
          "principal_payment_frequency": codes.FREQUENCY, "type_of_guarantee_provider": codes.GUARANTOR,
          "interest_rate_type": codes.RATE_TYPE, "occupancy_type": codes.OCCUPANCY, "property_type": codes.PROPERTY_TYPE,
          "original_valuation_type": codes.VALUATION_METHOD, "current_valuation_type": codes.VALUATION_METHOD,
          "account_status": codes.ACCOUNT_STATUS}

# Book A's ESMA deliveries in the ECB layout, one row per part and property.
BOOK_A_ESMA_TAPE_SQL = f"""
{_DELIVERED_SQL}, t AS (
  SELECT rl.*, c.* EXCLUDE (loan_identifier, cut_off, pool, etl_source_file, etl_updated)
  FROM rl JOIN coll c ON rl.loan_identifier = c.loan_identifier AND rl.cut_off = c.cut_off AND rl.pool = c.pool
  WHERE book = 'A' AND {_day_sql("pool_additional_date")} IS NOT NULL)
SELECT cut_off AS pool_cut_off_date, pool AS pool_identifier, loan_identifier, borrower_identifier, property_identifier,
  {", ".join(f"{esma_num(c)} AS {c}" for c in _PLAIN_NUMBERS)},
  {", ".join(f"{esma_num(c, 'INTEGER')} AS {c}" for c in ("loan_term", "interest_rate_reset_interval"))},
  {", ".join(f"{_day_sql(c)} AS {c}" for c in _DAYS)},
  {", ".join(_coded_sql(c, code_list) for c, code_list in _CODED.items())},
  CASE WHEN payment_type = 'BLLT' THEN 1 ELSE 2 END AS repayment_method,
  coalesce({esma_num("original_balance")}, 0) AS original_balance,
  coalesce({esma_num("current_balance")}, 0) - coalesce({esma_num("deposit_amount")}, 0) AS current_balance,
  nullif({esma_num("deposit_amount")}, 0) AS retained_amount,
  CASE WHEN interest_rate_type IN ('FXRL', 'FXPR', 'FLCF') THEN coalesce({esma_num("current_interest_rate")}, 0)
       WHEN interest_rate_type = 'OTHR' THEN NULL ELSE {esma_num("current_interest_rate_margin")} END AS current_interest_rate_margin,
  strftime({_day_sql("interest_revision_date_1")}, '%Y-%m') AS interest_revision_date_1,
  {", ".join(f"100 * ({esma_num(c)}) AS {c}" for c in ("original_loan_to_value", "current_loan_to_value"))},
  CASE WHEN {esma_num("arrears_balance")} > 5
       THEN CAST(floor({esma_num("number_months_in_arrears")} / 30 + 0.5) AS INTEGER) END AS number_months_in_arrears
FROM t
"""
