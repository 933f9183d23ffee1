"""One monthly history of book A across its change of feed.

Months up to a switch date come from the legacy text tape, later ones from the ESMA
files. They are stored in one table by cut-off. The columns that only the ESMA files
deliver were added with them: earlier months are stored without and read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions.parsing import day_month_year
from hypotheca.operators.relational import latest_per_key, with_group_totals
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date, earliest_value, month_end
from hypotheca.plans.sqltext import BOOK_A_TAPE_SQL, tiebreak, with_ctes
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import read_months, replace_months, stored_months
from hypotheca.sources.tables import Tables

CUT_OFF = "pool_cut_off_date"
LEGACY = ("feed string, pool_cut_off_date date, loan_identifier string, borrower_identifier string, account_status int, "
          "gross_balance double, deposit double, net_balance double, borrower_arrears double, current_interest_rate double")
SCHEMA = LEGACY + ", interest_rate_type int, current_interest_rate_margin double, principal_payment_frequency int"
ADDED = ["interest_rate_type", "current_interest_rate_margin", "principal_payment_frequency"]
COMMON = [CUT_OFF, "loan_identifier", "borrower_identifier", "account_status"]
AMOUNTS = ["current_balance", "retained_amount", "arrears_balance", "current_interest_rate"]


def legacy_months(tape: DataFrame) -> DataFrame:
    """The legacy tape's parts; its balance is gross and its arrears are the borrower's."""
    deposit = F.coalesce("retained_amount", F.lit(0.0))
    return tape.select(F.lit("ecb").alias("feed"), *COMMON, F.col("current_balance").alias("gross_balance"), deposit.alias("deposit"),
                       (F.col("current_balance") - deposit).alias("net_balance"), F.col("arrears_balance").alias("borrower_arrears"),
                       "current_interest_rate")


def esma_months(esma_loans: DataFrame, esma_collateral: DataFrame) -> DataFrame:
    """The ESMA files' parts; their balance is net of the deposit and their arrears are the part's own."""
    deposit = F.coalesce("retained_amount", F.lit(0.0))
    rows = tapes.book_a_esma_tape(esma_loans, esma_collateral, "etl_updated").select(*COMMON, *AMOUNTS, *ADDED, "etl_updated")
    parts = latest_per_key(rows, [CUT_OFF, "loan_identifier"]).withColumns(
        {"deposit": deposit, "gross_balance": F.col("current_balance") + deposit})
    parts = with_group_totals(parts.where("gross_balance > 0 OR deposit > 0"), [CUT_OFF, "borrower_identifier"],
                              [F.sum("arrears_balance").alias("borrower_arrears")])
    return parts.select(F.lit("esma").alias("feed"), *COMMON, "gross_balance", "deposit", F.col("current_balance").alias("net_balance"),
                        "borrower_arrears", "current_interest_rate", *ADDED)


def book_a_history_build_job(spark: SparkSession, data_dir: str, switch=None, path: str | None = None) -> DataFrame:
    """Store the history at ``path`` (default: a new table) with the feed changing after the
    month-end ``switch`` (default: the month before the first ESMA files of book A)."""
    t = Tables(spark, data_dir)
    path = path or new_work_dir(spark, "book_a_history")
    files = tapes.book_a_esma_records(t.esma_loans_raw, [])
    s = as_date(switch) or month_end(earliest_value(files, "cut_off") or tapes.latest_raw_cut_off(t.ecb_tape_raw), -1)
    delivered = t.ecb_tape_raw.select(day_month_year(CUT_OFF).alias(CUT_OFF)).distinct().collect()  # one row per month
    legacy = {r[0] for r in delivered if r[0]} | set(stored_months(spark, path, CUT_OFF))
    tape = tapes.book_a_tape(t.ecb_tape_raw, ["account_status", "arrears_balance", "current_interest_rate"])
    replace_months(legacy_months(tape), path, CUT_OFF, sorted(m for m in legacy if m <= s))
    replace_months(esma_months(t.esma_loans_raw, t.esma_collateral_raw), path, CUT_OFF, since=month_end(s, 1))
    return read_months(spark, path, SCHEMA)


# Both feeds stacked, with the feed changing before the first month of book A's ESMA files.
BOOK_A_HISTORY_SQL = with_ctes(f"""
SELECT 'ecb' AS feed, pool_cut_off_date, loan_identifier, borrower_identifier, account_status, current_balance AS gross_balance,
       coalesce(retained_amount, 0) AS deposit, current_balance - coalesce(retained_amount, 0) AS net_balance,
       arrears_balance AS borrower_arrears, current_interest_rate, NULL AS interest_rate_type, NULL AS current_interest_rate_margin,
       NULL AS principal_payment_frequency
FROM tape WHERE pool_cut_off_date < (SELECT d FROM starts)
UNION ALL
SELECT 'esma', pool_cut_off_date, loan_identifier, borrower_identifier, account_status, current_balance + coalesce(retained_amount, 0),
       coalesce(retained_amount, 0), current_balance, sum(arrears_balance) OVER (PARTITION BY pool_cut_off_date, borrower_identifier),
       current_interest_rate, interest_rate_type, current_interest_rate_margin, principal_payment_frequency
FROM (SELECT DISTINCT ON (pool_cut_off_date, loan_identifier) e.* FROM esma e
      JOIN (SELECT loan_identifier, substr(etl_source_file, 18, 3) AS pool_identifier, substr(etl_source_file, 1, 6) AS month,
                   max(etl_updated) AS loaded FROM esma_loans_raw GROUP BY ALL) l
        ON l.loan_identifier = e.loan_identifier AND l.pool_identifier = e.pool_identifier AND l.month = strftime(pool_cut_off_date, '%Y%m')
      ORDER BY pool_cut_off_date, e.loan_identifier, loaded DESC, {tiebreak([*COMMON[2:], *AMOUNTS, *ADDED])})
WHERE current_balance + coalesce(retained_amount, 0) > 0 OR retained_amount > 0
""", tape=BOOK_A_TAPE_SQL, esma=tapes.BOOK_A_ESMA_TAPE_SQL, starts="""
SELECT last_day(CAST(strptime(min(substr(etl_source_file, 1, 6)), '%Y%m') AS DATE)) AS d FROM esma_loans_raw
WHERE regexp_matches(etl_source_file, '^[0-9]{6}')""")
