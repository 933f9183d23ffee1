"""Book B's source-system snapshots: tape rebuild, reconciliation with the
delivered tape, pool composition, applications and register-based controls.

Snapshots are full copies of a back-office table per load (``etl_updated``);
"latest" always means the table-wide latest load, found with a one-row
aggregate that is broadcast back (its size is one row by construction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions import codes
from hypotheca.functions.banding import recode
from hypotheca.functions.parsing import esma_number
from hypotheca.operators.relational import first_per_key, table_latest
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date, latest_value, month_end
from hypotheca.plans.sqltext import BOOK_B_RECORDS_SQL, esma_num, with_ctes
from hypotheca.sources.tables import Tables

ALLOWED_VALUATION_TYPES = ["full", "desktop", "index", "new_build"]
ALLOWED_REPORT_TYPES = ["full", "desktop"]
AMOUNT_TOLERANCE = 1.0
RATE_TOLERANCE = 0.01


def part_key(loan: Column, part: Column) -> Column:
    """Book B part identifier: loan number in 7 digits, part number in 2."""
    return F.concat(F.lpad(loan.cast("string"), 7, "0"), F.lpad(part.cast("string"), 2, "0"))


def loan_of_part(loan_identifier: Column) -> Column:
    """The loan number of a book B part identifier (its first 7 characters)."""
    return F.substring(loan_identifier, 1, 7).try_cast("bigint")


def source_tape_rebuild(parts: DataFrame, collateral: DataFrame) -> DataFrame:
    """Book B's part tape rebuilt from the latest source snapshots.

    Loan-level inputs (main collateral, active valuation) are aggregated per
    loan before joining, so a loan with many collateral rows does not fan
    out the parts.
    """
    p = table_latest(parts).where(F.col("pool_end_date").isNull())
    c = table_latest(collateral)
    per_loan = c.groupBy("loan_number").agg(
        F.max(F.when(F.col("is_main") == "T", F.col("collateral_id"))).alias("main_collateral_id"),
        F.sum(F.when(F.col("status") == "active", F.col("valuation_amount"))).cast("decimal(28,2)")
        .alias("valuation"))
    loan_out = p.groupBy("loan_number").agg(F.sum("outstanding").alias("_loan_outstanding"))
    j = p.join(per_loan, "loan_number", "left").join(loan_out, "loan_number", "left")
    ltv = F.when(F.col("valuation").isNotNull() & (F.col("valuation") != 0),
                 F.round(F.col("_loan_outstanding").cast("decimal(22,2)") * 100
                         / F.col("valuation").cast("decimal(14,2)"), 2).cast("double"))
    return j.select(part_key(F.col("loan_number"), F.col("part_number")).alias("loan_identifier"),
                    "loan_number", "part_number", "principal", "outstanding", "interest_rate", "term_months",
                    "repayment_type", "deposit_amount", "arrears_months", "main_collateral_id", "valuation",
                    ltv.alias("current_ltv"))


def reconciliation_cut_off(parts: DataFrame):
    """The delivered month compared with a source load: the month-end before it."""
    # The date is taken in Spark, in the session's time zone, not in that of the machine that runs this.
    latest = parts.agg(F.to_date(F.max("etl_updated"))).first()[0]
    return month_end(latest, -1)


def delivered_side(records_b: DataFrame, cut_off) -> DataFrame:
    return records_b.where(F.col("cut_off") == F.lit(as_date(cut_off))).select(
        "loan_identifier", esma_number("original_balance").alias("original_balance"),
        esma_number("current_balance").alias("current_balance"),
        esma_number("deposit_amount").alias("deposit_amount"),
        esma_number("current_interest_rate").alias("current_interest_rate"),
        esma_number("loan_term", "int").alias("loan_term"),
        esma_number("number_months_in_arrears", "int").alias("number_months_in_arrears"),
        recode(F.col("payment_type"), codes.PAYMENT_TYPE).alias("payment_type"))


def reconcile_fields(rebuilt: DataFrame, delivered: DataFrame) -> DataFrame:
    """Match and mismatch counts per field over the parts on both sides."""
    j = rebuilt.join(delivered, "loan_identifier", "inner")

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    checks = [
        ("principal", F.abs(z("principal") - z("original_balance")) < AMOUNT_TOLERANCE),
        ("outstanding", F.abs(z("outstanding") - z("current_balance")) < AMOUNT_TOLERANCE),
        ("deposit_amount", F.abs(z("deposit_amount") - F.coalesce(F.col("delivered_deposit"), F.lit(0.0)))
         < AMOUNT_TOLERANCE),
        ("interest_rate", F.abs(z("interest_rate") - z("current_interest_rate")) < RATE_TOLERANCE),
        ("term_months", F.coalesce(F.col("term_months") == F.col("loan_term"), F.lit(False))),
        ("arrears_months", z("arrears_months") == z("number_months_in_arrears")),
        ("repayment_type", z("repayment_type") == z("payment_type")),
    ]
    j = j.withColumnRenamed("deposit_amount", "deposit_amount")
    stacked = j.select(F.explode(F.array(*[F.struct(F.lit(n).alias("field"), c.alias("ok")) for n, c in checks]))
                       .alias("c")).select("c.field", "c.ok")
    return stacked.groupBy("field").agg(F.count_if(F.col("ok")).alias("matched"),
                                        F.count_if(~F.col("ok")).alias("mismatched"))


def reconcile_keys(rebuilt: DataFrame, delivered: DataFrame) -> DataFrame:
    l = rebuilt.select(F.col("loan_identifier").alias("_l")).where(F.col("_l").isNotNull()).distinct()
    r = delivered.select(F.col("loan_identifier").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    j = l.join(r, F.col("_l") == F.col("_r"), "full")
    return j.select(F.coalesce("_l", "_r").alias("loan_identifier"),
                    F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), F.lit("both"))
                    .when(F.col("_l").isNotNull(), F.lit("source only")).otherwise(F.lit("tape only")).alias("side"))


def value_breaks(rebuilt: DataFrame, delivered: DataFrame, threshold: float = 1.0) -> DataFrame:
    j = rebuilt.join(delivered, "loan_identifier", "inner").select(
        "loan_identifier", F.col("outstanding").cast("double").alias("source_balance"),
        F.col("current_balance").alias("tape_balance"))
    gap = F.abs(F.coalesce(F.col("source_balance"), F.lit(0.0)) - F.coalesce(F.col("tape_balance"), F.lit(0.0)))
    return (j.withColumn("gap", gap).where(F.col("gap") >= threshold)
            .orderBy(F.col("gap").desc(), F.col("loan_identifier").asc()))


def unmatched_rows(rebuilt: DataFrame, delivered: DataFrame) -> DataFrame:
    """Rows on one side only; NULL keys never match, so they always appear."""
    src = rebuilt.join(delivered.select("loan_identifier"), "loan_identifier", "left_anti").select(
        F.lit("source").alias("side"), "loan_identifier", F.col("outstanding").cast("double").alias("balance"),
        "interest_rate", F.col("term_months").alias("term"))
    tape = delivered.join(rebuilt.select("loan_identifier"), "loan_identifier", "left_anti").select(
        F.lit("tape").alias("side"), "loan_identifier", F.col("current_balance").alias("balance"),
        F.col("current_interest_rate").alias("interest_rate"), F.col("loan_term").alias("term"))
    return src.unionByName(tape)


def latest_application_status(status: DataFrame) -> DataFrame:
    """Per application: the latest status date, then the highest sequence
    number, then the status first in binary order."""
    s = status.select("loan_number", "application_index", "sequence_number", "status_date", "status",
                      "application_type")
    return first_per_key(s, ["loan_number", "application_index"],
                         [-F.unix_date("status_date"), -F.col("sequence_number"), F.col("status")])


def pool_composition(parts: DataFrame, collateral: DataFrame, pools: DataFrame) -> DataFrame:
    """Open parts of the chosen pools at the latest load, once per active
    collateral row of the loan, with the loan's deposits on its lowest part."""
    p = table_latest(parts)
    per_loan = p.groupBy("loan_number").agg(
        F.sum(F.coalesce(F.col("deposit_amount"), F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)")
        .alias("_deposits"), F.min("part_number").alias("_lowest"))
    chosen = (p.where(F.col("pool_end_date").isNull())
              .join(F.broadcast(pools.select("pool_number").distinct()), "pool_number", "left_semi"))
    c = table_latest(collateral).where(F.col("status") == "active").select(
        "loan_number", "collateral_id", "valuation_amount").distinct()
    j = chosen.join(per_loan, "loan_number", "left").join(c, "loan_number", "left")
    alloc = F.when(F.col("part_number") == F.col("_lowest"), F.col("_deposits")).otherwise(
        F.lit(0).cast("decimal(28,2)"))
    return j.select("loan_number", "part_number", "pool_number", "outstanding", "interest_rate", "collateral_id",
                    "valuation_amount", alloc.cast("decimal(28,2)").alias("allocated_deposit"))


def bridge_over_value(parts: DataFrame, collateral: DataFrame) -> DataFrame:
    c = table_latest(collateral).where(F.col("status") == "active")
    top = first_per_key(c.select("loan_number", "collateral_id", "valuation_amount", "is_bridging"),
                        ["loan_number"], [F.col("valuation_amount").isNull(), -F.col("valuation_amount"),
                                          F.col("collateral_id")])
    p = table_latest(parts).select("loan_number", "part_number", "outstanding")
    largest = first_per_key(p, ["loan_number"], [F.col("outstanding").isNull(), -F.col("outstanding"),
                                                 F.col("part_number")])
    j = top.join(largest, "loan_number", "inner")
    return j.where((F.col("is_bridging") == "T") & (F.col("outstanding") > 0.98 * F.col("valuation_amount"))).select(
        "loan_number", "collateral_id", "valuation_amount", "part_number", "outstanding")


def consumer_share(parts: DataFrame, collateral: DataFrame) -> DataFrame:
    p = table_latest(parts).groupBy("loan_number").agg(F.max("consumer_amount").alias("consumer_amount"))
    c = (table_latest(collateral).where(F.col("status") == "active")
         .groupBy("loan_number", "collateral_id").agg(F.max("valuation_amount").alias("v"))
         .groupBy("loan_number").agg(F.sum("v").cast("decimal(28,2)").alias("valuation")))
    return (p.join(c, "loan_number", "inner")
            .where(F.col("consumer_amount") > 0.5 * F.col("valuation"))
            .select("loan_number", "consumer_amount", "valuation"))


def booked_loans(records_b: DataFrame, cut_off) -> DataFrame:
    return (records_b.where(F.col("cut_off") == F.lit(as_date(cut_off)))
            .select(loan_of_part(F.col("loan_identifier")).alias("loan_number")).distinct())


def valuation_evidence(collateral: DataFrame, booked: DataFrame) -> DataFrame:
    c = table_latest(collateral).select("collateral_id", "loan_number", "report_type", "valuation_type").distinct()
    c = c.join(booked.withColumn("_booked", F.lit(True)), "loan_number", "left")
    issues = F.array(
        F.when(F.col("report_type").isNull(), F.lit("no report")),
        F.when(F.col("report_type").isNotNull() & ~F.col("report_type").isin(ALLOWED_REPORT_TYPES),
               F.lit("report not allowed")),
        F.when((F.col("valuation_type") == "tax") & F.col("_booked").isNull(),
               F.lit("tax valuation, loan not booked")))
    return (c.select("collateral_id", "loan_number", F.explode(issues).alias("issue"), "report_type", "valuation_type")
            .where(F.col("issue").isNotNull()).distinct())


def valuation_type_control(collateral: DataFrame, parts: DataFrame) -> DataFrame:
    c = table_latest(collateral).where(~F.col("valuation_type").isin(ALLOWED_VALUATION_TYPES)).select(
        "collateral_id", "loan_number", "valuation_type").distinct()
    p = table_latest(parts).select("loan_number", "customer_number").distinct()
    j = c.join(p, "loan_number", "left")
    return j.groupBy("collateral_id").agg(F.max("valuation_type").alias("valuation_type"),
                                          F.count_distinct("customer_number").alias("borrowers"))


def collateral_country_control(collateral: DataFrame, booked: DataFrame) -> DataFrame:
    c = table_latest(collateral).where(F.col("country") != "NL").select("collateral_id", "loan_number", "country")
    return c.join(booked, "loan_number", "left_semi").distinct().select("collateral_id", "loan_number", "country")


def bridge_loans(parts: DataFrame, collateral: DataFrame, fixed_months: int = 30) -> DataFrame:
    p = table_latest(parts).where(F.col("fixed_rate_months") == fixed_months).select(
        "loan_number", "part_number", "term_months")
    c = table_latest(collateral).where(F.col("status") == "active").select(
        "loan_number", "collateral_id", "is_bridging").distinct()
    return p.join(c, "loan_number", "left").select(
        "loan_number", "part_number", "term_months", (F.col("term_months") <= fixed_months).alias("term_check"),
        "collateral_id", "is_bridging")


def first_valuation(collateral: DataFrame) -> DataFrame:
    """Per loan, the main collateral row with the earliest valuation date over
    all loads (ties: lowest collateral id, then earliest load)."""
    c = collateral.where(F.col("is_main") == "T").select("loan_number", "collateral_id", "valuation_date",
                                                          "etl_updated", "valuation_amount")
    return first_per_key(c, ["loan_number"], [F.col("valuation_date").isNull(), F.col("valuation_date"),
                                              F.col("collateral_id"), F.col("etl_updated")])


def over_first_valuation(records_b: DataFrame, collateral: DataFrame, cut_off) -> DataFrame:
    b = (records_b.where((F.col("cut_off") == F.lit(as_date(cut_off))) & (F.col("payment_type") == "BLLT"))
         .groupBy(loan_of_part(F.col("loan_identifier")).alias("loan_number"))
         .agg(F.sum(esma_number("original_balance")).alias("bullet_original")))
    fv = first_valuation(collateral)
    return (b.join(fv, "loan_number", "inner")
            .where(F.col("bullet_original") > 0.98 * F.col("valuation_amount"))
            .select("loan_number", "bullet_original", F.col("valuation_amount").alias("first_valuation"),
                    F.col("valuation_date").alias("first_valuation_date")))


# ---------------------------------------------------------------- jobs

def _sides(spark, data_dir):
    t = Tables(spark, data_dir)
    rebuilt = source_tape_rebuild(t.source_loan_parts, t.source_collateral)
    d = reconciliation_cut_off(t.source_loan_parts)
    delivered = delivered_side(tapes.book_b_records(t.esma_loans_raw), d)
    return rebuilt, delivered


def source_tape_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return source_tape_rebuild(t.source_loan_parts, t.source_collateral)


def reconcile_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rebuilt, delivered = _sides(spark, data_dir)
    return reconcile_fields(rebuilt, delivered.withColumnRenamed("deposit_amount", "delivered_deposit"))


def reconcile_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_keys(*_sides(spark, data_dir))


def value_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_breaks(*_sides(spark, data_dir))


def unmatched_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_rows(*_sides(spark, data_dir))


def latest_application_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_application_status(Tables(spark, data_dir).application_status)


def pool_composition_report_job(spark: SparkSession, data_dir: str, pools=None) -> DataFrame:
    """Pool composition for the given pools (default: every pool at the latest load)."""
    t = Tables(spark, data_dir)
    if pools is None:
        pools = table_latest(t.source_loan_parts).select("pool_number").distinct()
    elif isinstance(pools, (list, tuple, set)):
        pools = spark.createDataFrame([(p,) for p in pools], "pool_number string")
    return pool_composition(t.source_loan_parts, t.source_collateral, pools)


def bridge_over_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bridge_over_value(t.source_loan_parts, t.source_collateral)


def consumer_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return consumer_share(t.source_loan_parts, t.source_collateral)


def _booked(spark, data_dir, cut_off):
    recs = tapes.book_b_records(Tables(spark, data_dir).esma_loans_raw, ["current_balance", "payment_type", "original_balance"])
    d = cut_off or tapes.latest_book_b_cut_off(Tables(spark, data_dir).esma_loans_raw)
    return recs, d


def valuation_evidence_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    recs, d = _booked(spark, data_dir, cut_off)
    return valuation_evidence(Tables(spark, data_dir).source_collateral, booked_loans(recs, d))


def valuation_type_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return valuation_type_control(t.source_collateral, t.source_loan_parts)


def collateral_country_control_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    recs, d = _booked(spark, data_dir, cut_off)
    return collateral_country_control(Tables(spark, data_dir).source_collateral, booked_loans(recs, d))


def bridge_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bridge_loans(t.source_loan_parts, t.source_collateral)


def over_first_valuation_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    recs, d = _booked(spark, data_dir, cut_off)
    return over_first_valuation(recs, Tables(spark, data_dir).source_collateral, d)


def bureau_notifications(parts: DataFrame, notices: DataFrame) -> DataFrame:
    """The credit bureau's notices at the latest load, each with the part's
    borrower, months in arrears and balance at the latest back-office load."""
    held = table_latest(parts).select("loan_number", "part_number", "customer_number", "arrears_months", "outstanding")
    return table_latest(notices).join(held, ["loan_number", "part_number"], "left").select(
        part_key(F.col("loan_number"), F.col("part_number")).alias("loan_identifier"), "notice_id", "notice_code",
        "contract_type", "start_date", "end_date", "remark", "customer_number", "arrears_months", "outstanding")


def bureau_notifications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bureau_notifications(t.source_loan_parts, t.bureau_notices)


def bureau_notice_control(parts: DataFrame, notices: DataFrame, months: int = 2) -> DataFrame:
    """Parts ``months`` or more in arrears without an open notice, and open
    notices without arrears or without a part, at the latest loads."""
    key = ["loan_number", "part_number"]
    held = table_latest(parts).select(*key, "customer_number", "arrears_months", "outstanding", F.lit(True).alias("_known"))
    opened = (table_latest(notices).where(F.col("end_date").isNull()).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("open_notices"), F.min("start_date").alias("first_start_date")))
    late = F.coalesce("arrears_months", F.lit(0))
    issue = (F.when(F.col("_known").isNull(), "unknown part")
             .when((late >= months) & F.col("open_notices").isNull(), "missing notice")
             .when((late == 0) & F.col("open_notices").isNotNull(), "notice without arrears"))
    return held.join(opened, key, "full").withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        *key, "issue", "customer_number", "arrears_months", "outstanding",
        F.coalesce("open_notices", F.lit(0)).cast("bigint").alias("open_notices"), "first_start_date")


def bureau_notice_control_job(spark: SparkSession, data_dir: str, months: int = 2) -> DataFrame:
    t = Tables(spark, data_dir)
    return bureau_notice_control(t.source_loan_parts, t.bureau_notices, months)


def source_tape_reconciliation(rebuilt: DataFrame, delivered: DataFrame) -> DataFrame:
    """All four reconciliation views stacked: (section, key, details as JSON)."""
    def stack(name, df, key):
        return df.select(F.lit(name).alias("section"), F.col(key).cast("string").alias("key"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("details"))
    fields = reconcile_fields(rebuilt, delivered.withColumnRenamed("deposit_amount", "delivered_deposit"))
    return (stack("fields", fields, "field")
            .unionByName(stack("keys", reconcile_keys(rebuilt, delivered).where(F.col("side") != "both"),
                               "loan_identifier"))
            .unionByName(stack("value_breaks", value_breaks(rebuilt, delivered), "loan_identifier"))
            .unionByName(stack("unmatched_rows", unmatched_rows(rebuilt, delivered), "loan_identifier")))


def source_tape_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_tape_reconciliation(*_sides(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_LATEST_PARTS = "SELECT * FROM source_loan_parts WHERE etl_updated = (SELECT max(etl_updated) FROM source_loan_parts)"
_LATEST_COLL = "SELECT * FROM source_collateral WHERE etl_updated = (SELECT max(etl_updated) FROM source_collateral)"

# Current status per application: latest date, then highest sequence, then first status.
LATEST_APPLICATION_STATUS_SQL = """
SELECT loan_number, application_index, sequence_number, status_date, status, application_type FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_number, application_index
                               ORDER BY status_date DESC, sequence_number DESC, status ASC,
                                        application_type ASC NULLS FIRST) AS rn
  FROM application_status)
WHERE rn = 1
"""

# Book B's part tape rebuilt from the latest source loads.
SOURCE_TAPE_REBUILD_SQL = f"""
WITH p AS ({_LATEST_PARTS}), c AS ({_LATEST_COLL}),
open_parts AS (SELECT * FROM p WHERE pool_end_date IS NULL),
main AS (SELECT loan_number, max(collateral_id) AS main_collateral_id FROM c WHERE is_main = 'T' GROUP BY 1),
val AS (SELECT loan_number, CAST(sum(valuation_amount) AS DECIMAL(28,2)) AS valuation FROM c
        WHERE status = 'active' GROUP BY 1),
lo AS (SELECT loan_number, sum(outstanding) AS loan_outstanding FROM open_parts GROUP BY 1)
SELECT lpad(CAST(o.loan_number AS VARCHAR), 7, '0') || lpad(CAST(o.part_number AS VARCHAR), 2, '0') AS loan_identifier,
  o.loan_number, o.part_number, o.principal, o.outstanding, o.interest_rate, o.term_months, o.repayment_type,
  o.deposit_amount, o.arrears_months, main.main_collateral_id, val.valuation,
  CASE WHEN val.valuation IS NULL OR val.valuation = 0 THEN NULL
       ELSE CAST(round(CAST(100 * lo.loan_outstanding AS DECIMAL(38,10)) / val.valuation, 2) AS DOUBLE) END
    AS current_ltv
FROM open_parts o LEFT JOIN main USING (loan_number) LEFT JOIN val USING (loan_number)
LEFT JOIN lo USING (loan_number)
"""

# Loans whose consumer amount exceeds half of the active collateral value.
CONSUMER_SHARE_SQL = f"""
WITH p AS (SELECT loan_number, max(consumer_amount) AS consumer_amount FROM ({_LATEST_PARTS}) GROUP BY 1),
c AS (SELECT loan_number, CAST(sum(v) AS DECIMAL(28,2)) AS valuation FROM (
        SELECT loan_number, collateral_id, max(valuation_amount) AS v FROM ({_LATEST_COLL})
        WHERE status = 'active' GROUP BY 1, 2) GROUP BY 1)
SELECT loan_number, consumer_amount, valuation FROM p JOIN c USING (loan_number)
WHERE consumer_amount > 0.5 * valuation
"""

# Collateral valued by a method outside the allowed four, with borrowers affected.
VALUATION_TYPE_CONTROL_SQL = f"""
WITH c AS (SELECT DISTINCT collateral_id, loan_number, valuation_type FROM ({_LATEST_COLL})
           WHERE valuation_type NOT IN ('full', 'desktop', 'index', 'new_build')),
p AS (SELECT DISTINCT loan_number, customer_number FROM ({_LATEST_PARTS}))
SELECT collateral_id, max(valuation_type) AS valuation_type, count(DISTINCT customer_number) AS borrowers
FROM c LEFT JOIN p USING (loan_number) GROUP BY collateral_id
"""

# Parts with a 30-month fixed period and their active collateral.
BRIDGE_LOANS_SQL = f"""
WITH p AS (SELECT loan_number, part_number, term_months FROM ({_LATEST_PARTS}) WHERE fixed_rate_months = 30),
c AS (SELECT DISTINCT loan_number, collateral_id, is_bridging FROM ({_LATEST_COLL}) WHERE status = 'active')
SELECT p.loan_number, part_number, term_months, term_months <= 30 AS term_check, collateral_id, is_bridging
FROM p LEFT JOIN c USING (loan_number)
"""

_DELIVERED = with_ctes(f"""
SELECT loan_identifier, {esma_num('original_balance')} AS original_balance,
  {esma_num('current_balance')} AS current_balance, {esma_num('current_interest_rate')} AS current_interest_rate,
  {esma_num('loan_term', 'INTEGER')} AS loan_term
FROM recs
WHERE cut_off = (SELECT last_day(CAST(max(etl_updated) AS DATE) - INTERVAL 1 MONTH) FROM source_loan_parts)
""", recs=BOOK_B_RECORDS_SQL)

# Which parts exist in the source rebuild, the delivered tape, or both.
RECONCILE_KEYS_SQL = f"""
WITH l AS (SELECT DISTINCT loan_identifier FROM ({SOURCE_TAPE_REBUILD_SQL}) WHERE loan_identifier IS NOT NULL),
r AS (SELECT DISTINCT loan_identifier FROM ({_DELIVERED}) WHERE loan_identifier IS NOT NULL)
SELECT coalesce(l.loan_identifier, r.loan_identifier) AS loan_identifier,
  CASE WHEN l.loan_identifier IS NOT NULL AND r.loan_identifier IS NOT NULL THEN 'both'
       WHEN l.loan_identifier IS NOT NULL THEN 'source only' ELSE 'tape only' END AS side
FROM l FULL OUTER JOIN r ON l.loan_identifier = r.loan_identifier
"""

# Parts whose balances differ by at least 1.00 between rebuild and tape.
VALUE_BREAKS_SQL = f"""
SELECT loan_identifier, source_balance, tape_balance,
       abs(coalesce(source_balance, 0) - coalesce(tape_balance, 0)) AS gap
FROM (SELECT l.loan_identifier, CAST(l.outstanding AS DOUBLE) AS source_balance, r.current_balance AS tape_balance
      FROM ({SOURCE_TAPE_REBUILD_SQL}) l JOIN ({_DELIVERED}) r USING (loan_identifier))
WHERE abs(coalesce(source_balance, 0) - coalesce(tape_balance, 0)) >= 1.0
ORDER BY gap DESC, loan_identifier
"""

# Collateral outside NL of loans with a book B record at the latest cut-off.
COLLATERAL_COUNTRY_CONTROL_SQL = with_ctes(f"""
SELECT DISTINCT collateral_id, loan_number, country FROM ({_LATEST_COLL}) c
WHERE country <> 'NL'
  AND loan_number IN (SELECT TRY_CAST(substr(loan_identifier, 1, 7) AS BIGINT) FROM recs
                      WHERE cut_off = (SELECT max(cut_off) FROM recs))
""", recs=BOOK_B_RECORDS_SQL)

_DELIVERED_FULL = with_ctes(f"""
SELECT loan_identifier, {esma_num('original_balance')} AS original_balance,
  {esma_num('current_balance')} AS current_balance, {esma_num('deposit_amount')} AS deposit_amount,
  {esma_num('current_interest_rate')} AS current_interest_rate, {esma_num('loan_term', 'INTEGER')} AS loan_term,
  {esma_num('number_months_in_arrears', 'INTEGER')} AS number_months_in_arrears,
  CASE payment_type WHEN 'FRXX' THEN 1 WHEN 'FIXE' THEN 2 WHEN 'BLLT' THEN 6 END AS payment_type
FROM recs
WHERE cut_off = (SELECT last_day(CAST(max(etl_updated) AS DATE) - INTERVAL 1 MONTH) FROM source_loan_parts)
""", recs=BOOK_B_RECORDS_SQL)

# Match and mismatch counts per field between the source rebuild and the delivered tape.
RECONCILE_FIELDS_SQL = f"""
WITH j AS (SELECT l.*, r.original_balance, r.current_balance, r.deposit_amount AS tape_deposit,
                  r.current_interest_rate, r.loan_term, r.number_months_in_arrears, r.payment_type
           FROM ({SOURCE_TAPE_REBUILD_SQL}) l JOIN ({_DELIVERED_FULL}) r USING (loan_identifier)),
c AS (
  SELECT 'principal' AS field, abs(coalesce(principal, 0) - coalesce(original_balance, 0)) < 1.0 AS ok FROM j
  UNION ALL SELECT 'outstanding', abs(coalesce(outstanding, 0) - coalesce(current_balance, 0)) < 1.0 FROM j
  UNION ALL SELECT 'deposit_amount', abs(coalesce(deposit_amount, 0) - coalesce(tape_deposit, 0)) < 1.0 FROM j
  UNION ALL SELECT 'interest_rate', abs(coalesce(interest_rate, 0) - coalesce(current_interest_rate, 0)) < 0.01 FROM j
  UNION ALL SELECT 'term_months', coalesce(term_months = loan_term, false) FROM j
  UNION ALL SELECT 'arrears_months', coalesce(arrears_months, 0) = coalesce(number_months_in_arrears, 0) FROM j
  UNION ALL SELECT 'repayment_type', coalesce(repayment_type, 0) = coalesce(payment_type, 0) FROM j)
SELECT field, count(*) FILTER (WHERE ok) AS matched, count(*) FILTER (WHERE NOT ok) AS mismatched
FROM c GROUP BY field
"""

# Rows present on one side only of the source-versus-tape reconciliation.
UNMATCHED_ROWS_SQL = f"""
WITH l AS ({SOURCE_TAPE_REBUILD_SQL}), r AS ({_DELIVERED_FULL})
SELECT 'source' AS side, loan_identifier, CAST(outstanding AS DOUBLE) AS balance, interest_rate, term_months AS term
FROM l WHERE loan_identifier IS NULL OR loan_identifier NOT IN (SELECT loan_identifier FROM r
                                                                 WHERE loan_identifier IS NOT NULL)
UNION ALL
SELECT 'tape', loan_identifier, current_balance, current_interest_rate, loan_term
FROM r WHERE loan_identifier IS NULL OR loan_identifier NOT IN (SELECT loan_identifier FROM l
                                                                 WHERE loan_identifier IS NOT NULL)
"""

# Open parts of every pool at the latest load, per active collateral row, with allocated deposits.
POOL_COMPOSITION_REPORT_SQL = f"""
WITH p AS ({_LATEST_PARTS}),
per_loan AS (SELECT loan_number, CAST(sum(coalesce(deposit_amount, 0)) AS DECIMAL(28,2)) AS deposits,
                    min(part_number) AS lowest FROM p GROUP BY 1),
c AS (SELECT DISTINCT loan_number, collateral_id, valuation_amount FROM ({_LATEST_COLL}) WHERE status = 'active')
SELECT p.loan_number, p.part_number, p.pool_number, p.outstanding, p.interest_rate, c.collateral_id,
       c.valuation_amount,
       CAST(CASE WHEN p.part_number = per_loan.lowest THEN per_loan.deposits ELSE 0 END AS DECIMAL(28,2))
         AS allocated_deposit
FROM p JOIN per_loan USING (loan_number) LEFT JOIN c USING (loan_number)
WHERE p.pool_end_date IS NULL
"""

# Loans whose top-valued active collateral is bridging and whose largest part exceeds 98% of it.
BRIDGE_OVER_VALUE_SQL = f"""
WITH c AS (SELECT * FROM (SELECT loan_number, collateral_id, valuation_amount, is_bridging,
             row_number() OVER (PARTITION BY loan_number ORDER BY valuation_amount DESC NULLS LAST, collateral_id,
                                valuation_amount, is_bridging NULLS FIRST) AS rn
           FROM ({_LATEST_COLL}) WHERE status = 'active') WHERE rn = 1),
p AS (SELECT * FROM (SELECT loan_number, part_number, outstanding,
             row_number() OVER (PARTITION BY loan_number ORDER BY outstanding DESC NULLS LAST, part_number) AS rn
           FROM ({_LATEST_PARTS})) WHERE rn = 1)
SELECT loan_number, c.collateral_id, c.valuation_amount, p.part_number, p.outstanding
FROM c JOIN p USING (loan_number)
WHERE c.is_bridging = 'T' AND p.outstanding > 0.98 * c.valuation_amount
"""

# Collateral with missing or unacceptable valuation evidence at the latest cut-off.
VALUATION_EVIDENCE_SQL = with_ctes(f"""
SELECT DISTINCT * FROM (
  SELECT collateral_id, loan_number, 'no report' AS issue, report_type, valuation_type FROM c
  WHERE report_type IS NULL
  UNION ALL
  SELECT collateral_id, loan_number, 'report not allowed', report_type, valuation_type FROM c
  WHERE report_type IS NOT NULL AND report_type NOT IN ('full', 'desktop')
  UNION ALL
  SELECT collateral_id, loan_number, 'tax valuation, loan not booked', report_type, valuation_type FROM c
  WHERE valuation_type = 'tax' AND loan_number NOT IN (SELECT loan_number FROM booked WHERE loan_number IS NOT NULL))
""", recs=BOOK_B_RECORDS_SQL, c=f"SELECT DISTINCT collateral_id, loan_number, report_type, valuation_type FROM ({_LATEST_COLL})",
    booked="""SELECT DISTINCT TRY_CAST(substr(loan_identifier, 1, 7) AS BIGINT) AS loan_number FROM recs
              WHERE cut_off = (SELECT max(cut_off) FROM recs)""")

# Loans whose bullet balance exceeds 98% of their first recorded valuation.
OVER_FIRST_VALUATION_SQL = with_ctes(f"""
SELECT b.loan_number, b.bullet_original, f.valuation_amount AS first_valuation,
       f.valuation_date AS first_valuation_date
FROM (SELECT TRY_CAST(substr(loan_identifier, 1, 7) AS BIGINT) AS loan_number,
             sum({esma_num('original_balance')}) AS bullet_original
      FROM recs WHERE cut_off = (SELECT max(cut_off) FROM recs) AND payment_type = 'BLLT' GROUP BY 1) b
JOIN (SELECT * FROM (SELECT loan_number, valuation_amount, valuation_date, row_number() OVER (
          PARTITION BY loan_number ORDER BY valuation_date NULLS LAST, collateral_id, etl_updated,
                                            valuation_amount NULLS FIRST) AS rn
        FROM source_collateral WHERE is_main = 'T') WHERE rn = 1) f USING (loan_number)
WHERE b.bullet_original > 0.98 * f.valuation_amount
""", recs=BOOK_B_RECORDS_SQL)

# Parts in arrears without an open bureau notice, and open notices without arrears or part.
BUREAU_NOTICE_CONTROL_SQL = """
WITH p AS (SELECT * FROM source_loan_parts WHERE etl_updated = (SELECT max(etl_updated) FROM source_loan_parts)),
n AS (SELECT loan_number, part_number, count(*) AS open_notices, min(start_date) AS first_start_date FROM bureau_notices
      WHERE etl_updated = (SELECT max(etl_updated) FROM bureau_notices) AND end_date IS NULL GROUP BY ALL)
SELECT p.loan_number, p.part_number, 'missing notice' AS issue, customer_number, arrears_months, outstanding,
       0 AS open_notices, NULL::DATE AS first_start_date
FROM p ANTI JOIN n USING (loan_number, part_number) WHERE arrears_months >= 2
UNION ALL
SELECT loan_number, part_number, 'notice without arrears', customer_number, arrears_months, outstanding, open_notices,
       first_start_date
FROM p JOIN n USING (loan_number, part_number) WHERE coalesce(arrears_months, 0) = 0
UNION ALL
SELECT n.loan_number, n.part_number, 'unknown part', NULL, NULL, NULL, open_notices, first_start_date
FROM n ANTI JOIN p USING (loan_number, part_number)
"""
