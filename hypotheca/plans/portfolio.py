"""Reports that need both books' whole history: concentration, vintages, restatements and planned cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.functions import codes
from hypotheca.functions.banding import recode
from hypotheca.functions.parsing import any_esma_date, day_month_year, ecb_number, esma_number
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date
from hypotheca.plans.sqltext import BOOK_A_TAPE_SQL, BOOK_B_RECORDS_SQL, esma_num, iso_date_sql, with_ctes
from hypotheca.sources.files import file_cut_off
from hypotheca.sources.tables import Tables

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
LARGEST = 20


def net_balances(tape_a: DataFrame, records_b: DataFrame, *columns: str) -> DataFrame:
    """Both books' parts with ``net``, the balance less the construction deposit (both NULL as 0), as an exact decimal."""
    def net(balance, deposit):
        return (F.coalesce(balance, F.lit(0)) - F.coalesce(deposit, F.lit(0))).cast(TOTAL).alias("net")
    a = tape_a.select(F.lit("A").alias("book"), F.col("pool_cut_off_date").alias("cut_off"), "loan_identifier",
                      net(F.col("current_balance").cast(MONEY), F.col("retained_amount").cast(MONEY)), *columns)
    b = records_b.select(F.lit("B").alias("book"), "cut_off", "loan_identifier",
                         net(esma_number("current_balance", MONEY), esma_number("deposit_amount", MONEY)), *columns)
    return a.unionByName(b)


def largest_borrowers(balances: DataFrame, count: int = LARGEST) -> DataFrame:
    """Per book and cut-off, the ``count`` borrowers with the largest net balance and their share of the book.

    Borrowers are summed first, and each task keeps its own ``count`` largest before
    they are ranked together, so no task sorts a whole book."""
    sums = balances.groupBy("book", "cut_off", "borrower_identifier").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("net").cast(TOTAL).alias("net"))
    by_size = Window.partitionBy("book", "cut_off").orderBy(F.desc("net"), "borrower_identifier")
    top = sums.withColumn("position", F.row_number().over(by_size)).where(F.col("position") <= count)
    # A missing cut-off is a group like any other.
    books = balances.groupBy(F.col("book").alias("_book"), F.col("cut_off").alias("_cut_off")).agg(
        F.sum("net").cast("double").alias("_total"))
    return top.join(books, (F.col("book") == F.col("_book")) & F.col("cut_off").eqNullSafe(F.col("_cut_off"))).select(
        "book", "cut_off", "position", "borrower_identifier", "parts", "net",
        F.try_divide(100 * F.col("net").cast("double"), F.col("_total")).alias("share"))


def vintage_default_curves(parts: DataFrame) -> DataFrame:
    """Per origination year and cut-off, how many parts were seen and how many were ever in default.

    ``parts``: book, cut_off, loan_identifier, originated (date), defaulted. Each part counts at
    the month in which it is first seen and first in default; running sums over the
    months give the curves."""
    first = parts.groupBy("book", "loan_identifier").agg(
        F.min_by(F.year("originated"), "cut_off").alias("vintage"), F.min("cut_off").alias("seen"),
        F.min(F.when(F.col("defaulted"), F.col("cut_off"))).alias("default"))
    steps = first.select("book", "vintage", F.explode(F.array(
        F.struct(F.col("seen").alias("cut_off"), F.lit(1).alias("parts"), F.lit(0).alias("defaulted")),
        F.struct(F.col("default").alias("cut_off"), F.lit(0).alias("parts"), F.lit(1).alias("defaulted")))).alias("s"))
    steps = steps.where("s.cut_off IS NOT NULL").groupBy("book", "vintage", "s.cut_off").agg(
        F.sum("s.parts").alias("parts"), F.sum("s.defaulted").alias("defaulted"))
    months = parts.where("cut_off IS NOT NULL").select("book", "cut_off").distinct()
    # A row per vintage and month of its book, from here on.
    grid = steps.select("book", "vintage").distinct().join(months, "book").withColumns({"parts": F.lit(0), "defaulted": F.lit(0)})
    so_far = Window.partitionBy("book", "vintage").orderBy("cut_off").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (steps.unionByName(grid).groupBy("book", "vintage", "cut_off").agg(F.sum("parts").alias("parts"), F.sum("defaulted").alias("defaulted"))
             .select("book", "vintage", "cut_off", F.sum("parts").over(so_far).alias("parts"), F.sum("defaulted").over(so_far).alias("defaulted")))
    return curve.where("parts > 0").withColumn("default_rate", 100 * F.col("defaulted") / F.col("parts"))


def restatements(records: DataFrame) -> DataFrame:
    """Per book and cut-off, how far later deliveries changed the balances reported first.

    ``records``: book, cut_off, loan_identifier, balance, etl_updated, every delivery of every part."""
    at = F.struct("etl_updated", "balance")
    parts = records.groupBy("book", "cut_off", "loan_identifier").agg(
        # Of one load the highest balance counts, also in the earliest.
        F.min(F.struct(F.col("etl_updated"), (-F.col("balance")).alias("balance"))).alias("_first"), F.max(at).alias("_latest"))
    parts = parts.select("book", "cut_off", (-F.col("_first.balance")).alias("first"), F.col("_latest.balance").alias("latest"),
                         F.col("_latest.etl_updated").alias("loaded"))
    changed = F.col("first") != F.col("latest")
    sums = parts.groupBy("book", "cut_off").agg(
        F.count(F.lit(1)).alias("parts"), F.count_if(changed).alias("restated_parts"), F.sum("first").cast(TOTAL).alias("first_balance"),
        F.sum("latest").cast(TOTAL).alias("latest_balance"), F.max(F.when(changed, F.col("loaded"))).alias("last_restated"))
    return sums.select("book", "cut_off", "parts", "restated_parts", "first_balance", "latest_balance",
                       (F.col("latest_balance") - F.col("first_balance")).cast(TOTAL).alias("change"), "last_restated")


def contractual_cash_flows(parts: DataFrame, cut_off) -> DataFrame:
    """Principal and interest per book and future month-end until the last part matures.

    ``parts``: book, balance, rate (percent a year), maturity, payment_type (1 annuity, 2
    linear, else all at the end). Parts with the same terms pay in proportion to their
    balance, so balances are added up per term first, and only these sums are
    spread over months: their number does not grow with the parts of a term."""
    d = F.lit(as_date(cut_off))
    months = 12 * (F.year("maturity") - F.year(d)) + F.month("maturity") - F.month(d)
    kind = F.when(F.col("payment_type").isin(1, 2), F.col("payment_type")).otherwise(0)
    terms = (parts.where("balance > 0").groupBy(
        "book", F.greatest(F.coalesce(months, F.lit(1)), F.lit(1)).alias("m"), kind.alias("kind"),
        (F.coalesce("rate", F.lit(0.0)) / 1200).alias("r")).agg(F.count(F.lit(1)).alias("parts"), F.sum("balance").alias("b")))
    flows = terms.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("m"))))
    b, r, m, k = (F.col(c) for c in "brmk")
    # Annuity: principal grows by the rate each month; the balance before month k is what is left of it.
    growth = F.pow(1 + r, m) - 1
    annuity = F.when(growth == 0, b * (m - k + 1) / m).otherwise(b * (F.pow(1 + r, m) - F.pow(1 + r, k - 1)) / growth)
    annuity_paid = F.when(growth == 0, b / m).otherwise(b * r * F.pow(1 + r, k - 1) / growth)
    before = F.when(F.col("kind") == 1, annuity).when(F.col("kind") == 2, b * (m - k + 1) / m).otherwise(b)
    paid = F.when(F.col("kind") == 1, annuity_paid).when(F.col("kind") == 2, b / m).otherwise(F.when(k == m, b).otherwise(0.0))
    return flows.groupBy("book", F.last_day(F.add_months(d, k)).alias("month_end")).agg(
        F.sum("parts").alias("parts"), F.sum(paid).alias("principal"), F.sum(before * r).alias("interest"))


# ---------------------------------------------------------------- jobs

def largest_borrowers_job(spark: SparkSession, data_dir: str, count: int = LARGEST) -> DataFrame:
    t = Tables(spark, data_dir)
    return largest_borrowers(net_balances(
        tapes.book_a_tape(t.ecb_tape_raw, ["borrower_identifier"]),
        tapes.book_b_records(t.esma_loans_raw, ["current_balance", "deposit_amount", "borrower_identifier"]), "borrower_identifier"), count)


def vintage_default_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    a = tapes.book_a_tape(t.ecb_tape_raw, ["account_status", "loan_origination_date"]).select(
        F.lit("A").alias("book"), F.col("pool_cut_off_date").alias("cut_off"), "loan_identifier",
        F.col("loan_origination_date").alias("originated"), (F.col("account_status") == 3).alias("defaulted"))
    b = tapes.book_b_records(t.esma_loans_raw, ["account_status", "loan_origination_date"]).select(
        F.lit("B").alias("book"), "cut_off", "loan_identifier", any_esma_date("loan_origination_date").alias("originated"),
        (recode(F.col("account_status"), codes.ACCOUNT_STATUS) == 3).alias("defaulted"))
    return vintage_default_curves(a.unionByName(b))


def restatement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    cut = F.trim("pool_cut_off_date")
    a = t.ecb_tape_raw.select(F.lit("A").alias("book"), F.when(F.length(cut) == 10, day_month_year(cut)).alias("cut_off"), "loan_identifier",
                              F.coalesce(ecb_number("current_balance", MONEY), F.lit(0).cast(MONEY)).alias("balance"), "etl_updated")
    b = t.esma_loans_raw.where(F.col("etl_source_file").startswith("ANNEX2_")).select(
        F.lit("B").alias("book"), file_cut_off("etl_source_file").alias("cut_off"), "loan_identifier",
        F.coalesce(esma_number("current_balance", MONEY), F.lit(0).cast(MONEY)).alias("balance"), "etl_updated")
    return restatements(a.where("cut_off IS NOT NULL").unionByName(b))


def contractual_cash_flows_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Planned payments of the balances at a cut-off (default: the latest delivered)."""
    t = Tables(spark, data_dir)
    d = as_date(cut_off) or max(tapes.latest_raw_cut_off(t.ecb_tape_raw), tapes.latest_book_b_cut_off(t.esma_loans_raw))
    terms = ["current_interest_rate", "date_of_loan_maturity", "payment_type"]
    a, b = tapes.book_a_tape(t.ecb_tape_raw, terms), tapes.book_b_records(t.esma_loans_raw, ["current_balance", "deposit_amount", *terms])
    b = b.withColumns({"current_interest_rate": esma_number("current_interest_rate"),
                       "date_of_loan_maturity": any_esma_date("date_of_loan_maturity"),
                       "payment_type": recode(F.col("payment_type"), codes.PAYMENT_TYPE)})
    parts = net_balances(a, b, *terms).where(F.col("cut_off") == F.lit(d))
    return contractual_cash_flows(parts.select("book", F.col("net").cast("double").alias("balance"), F.col("current_interest_rate").alias("rate"),
                                               F.col("date_of_loan_maturity").alias("maturity"), "payment_type"), d)


# ---------------------------------------------------------------- reference SQL

_PARTS_SQL = f"""
SELECT 'A' AS book, pool_cut_off_date AS cut_off, loan_identifier, borrower_identifier, loan_origination_date AS originated,
       account_status = 3 AS defaulted, date_of_loan_maturity AS maturity, current_interest_rate AS rate, payment_type,
       coalesce(CAST(current_balance AS DECIMAL(18,2)), 0) - coalesce(CAST(retained_amount AS DECIMAL(18,2)), 0) AS net FROM tape
UNION ALL
SELECT 'B', cut_off, loan_identifier, borrower_identifier, {iso_date_sql('loan_origination_date')},
       account_status IN ({", ".join(f"'{c}'" for c, v in codes.ACCOUNT_STATUS.items() if v == 3)}),
       {iso_date_sql('date_of_loan_maturity')}, {esma_num('current_interest_rate')},
       CASE payment_type WHEN 'FRXX' THEN 1 WHEN 'FIXE' THEN 2 END,
       coalesce({esma_num('current_balance', 'DECIMAL(18,2)')}, 0) - coalesce({esma_num('deposit_amount', 'DECIMAL(18,2)')}, 0) FROM recs"""

# The twenty largest borrowers of each book and cut-off.
LARGEST_BORROWERS_SQL = with_ctes("""
SELECT book, cut_off, CAST(row_number() OVER (PARTITION BY book, cut_off ORDER BY net DESC, borrower_identifier) AS INTEGER) AS position,
       borrower_identifier, parts, net, 100 * CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY book, cut_off) AS DOUBLE), 0) AS share
FROM (SELECT book, cut_off, borrower_identifier, count(*) AS parts, sum(net) AS net FROM parts GROUP BY ALL)
QUALIFY position <= 20
""", tape=BOOK_A_TAPE_SQL, recs=BOOK_B_RECORDS_SQL, parts=_PARTS_SQL)

# Parts seen and defaulted so far, per origination year and cut-off.
VINTAGE_DEFAULT_CURVES_SQL = with_ctes("""
SELECT m.book, p.vintage, m.cut_off, count(*) AS parts, count(*) FILTER (p.first_default <= m.cut_off) AS defaulted,
       100.0 * count(*) FILTER (p.first_default <= m.cut_off) / count(*) AS default_rate
FROM (SELECT DISTINCT book, cut_off FROM parts) m
JOIN (SELECT book, loan_identifier, year(first(originated ORDER BY cut_off)) AS vintage, min(cut_off) AS seen,
             min(cut_off) FILTER (defaulted) AS first_default FROM parts GROUP BY ALL) p ON p.book = m.book AND p.seen <= m.cut_off
GROUP BY ALL
""", tape=BOOK_A_TAPE_SQL, recs=BOOK_B_RECORDS_SQL, parts=_PARTS_SQL)

_CUT_SQL = "CAST(try_strptime(regexp_replace(trim(pool_cut_off_date), '[./]', '-', 'g'), '%d-%m-%Y') AS DATE)"

# Balances as first and as last delivered, per book and cut-off.
RESTATEMENT_SQL = f"""
WITH r AS (
  SELECT 'A' AS book, {_CUT_SQL} AS cut_off, loan_identifier, coalesce(TRY_CAST(current_balance AS DECIMAL(18,2)), 0) AS balance, etl_updated
  FROM ecb_tape_raw WHERE length(trim(pool_cut_off_date)) = 10 AND {_CUT_SQL} IS NOT NULL
  UNION ALL
  SELECT 'B', last_day(CAST(try_strptime(substr(etl_source_file, 42, 7), '%Y_%m') AS DATE)), loan_identifier,
         coalesce(TRY_CAST(trim(current_balance) AS DECIMAL(18,2)), 0), etl_updated
  FROM esma_loans_raw WHERE starts_with(etl_source_file, 'ANNEX2_')),
p AS (SELECT book, cut_off, first(balance ORDER BY etl_updated, balance DESC) AS f, first(balance ORDER BY etl_updated DESC, balance DESC) AS l,
             max(etl_updated) AS loaded FROM r GROUP BY book, cut_off, loan_identifier)
SELECT book, cut_off, count(*) AS parts, count(*) FILTER (f <> l) AS restated_parts, sum(f) AS first_balance, sum(l) AS latest_balance,
       sum(l) - sum(f) AS change, max(loaded) FILTER (f <> l) AS last_restated
FROM p GROUP BY book, cut_off
"""

_PAID = """CASE WHEN kind = 1 AND r <> 0 THEN b * r / (1 - pow(1 + r, -m)) - before * r
               WHEN kind IN (1, 2) THEN b / m WHEN k = m THEN b ELSE 0 END"""

# Every part's payments month by month, each from the balance that the month before left.
CONTRACTUAL_CASH_FLOWS_SQL = with_ctes(f"""
SELECT * FROM (
  WITH RECURSIVE flows AS (
    SELECT *, 1 AS k, b AS before FROM due
    UNION ALL
    SELECT * EXCLUDE (k, before), k + 1, before - ({_PAID}) FROM flows WHERE k < m)
  SELECT book, last_day(CAST(d + to_months(k) AS DATE)) AS month_end, count(*) AS parts, sum({_PAID}) AS principal,
         sum(before * r) AS interest
  FROM flows GROUP BY ALL)
""", tape=BOOK_A_TAPE_SQL, recs=BOOK_B_RECORDS_SQL, parts=_PARTS_SQL, due="""
SELECT book, CAST(net AS DOUBLE) AS b, coalesce(rate, 0) / 1200 AS r, payment_type AS kind, d,
       greatest(1, coalesce(datediff('month', d, maturity), 1)) AS m
FROM parts JOIN (SELECT max(cut_off) AS d FROM parts) ON cut_off = d WHERE net > 0""")
