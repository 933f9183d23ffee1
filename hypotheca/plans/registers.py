"""The stored forbearance register: monthly candidates and the changes that credit management makes to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions.parsing import esma_number
from hypotheca.plans import arrears, tapes
from hypotheca.plans.params import as_date, latest_value
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import replace_table, store_version
from hypotheca.sources.tables import Tables

KEY = ["pool_cut_off_date", "loan_identifier"]
AMENDABLE = ["borrower_identifier", "eligibility_reason", "forbearance_date", "forbearance_flag", "forborne_exposure"]


def amended_register(register: DataFrame, amendments: DataFrame) -> DataFrame:
    """The register after every entry, in order of entry.

    An entry replaces the fields that it fills in every row of its part and
    cut-off, or becomes a new row. Applied in order, that leaves the last filled
    value of each field, so the entries are folded per part and joined once."""
    last = amendments.groupBy(*KEY).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("amendment_id"))).alias(f"_{c}") for c in AMENDABLE],
        F.max_by("entered_at", "amendment_id").alias("_etl_updated"))
    return register.join(last, KEY, "full").select(
        *KEY, *[F.coalesce(f"_{c}", c).alias(c) for c in [*AMENDABLE, "etl_updated"]])


def forbearance_amendments_apply_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply all entries and store the amended register at ``path`` (default: a new one)."""
    t = Tables(spark, data_dir)
    return store_version(amended_register(t.forbearance_register, t.forbearance_amendments),
                         path or new_work_dir(spark, "forbearance_register"))


def book_b_candidates(esma_loans: DataFrame, cut_off, load_time) -> DataFrame:
    """Register rows for book B's parts at least two months in arrears at the
    cut-off; the forbearance date and flag are left for the credit team to set."""
    at = F.col("pool_cut_off_date") == F.lit(as_date(cut_off))
    late = arrears.book_b_arrears_history(esma_loans).where(at & (F.col("consecutive_months_in_arrears") >= 2))
    balances = tapes.book_b_records(esma_loans, arrears.BOOK_B_COLUMNS).select(
        F.col("cut_off").alias("pool_cut_off_date"), "loan_identifier",
        F.round(esma_number("current_balance", "decimal(20,4)"), 2).cast("decimal(18,2)").alias("forborne_exposure"))
    return late.join(balances.where(at), KEY).select(
        *KEY, "borrower_identifier", F.lit("60 DPD+").alias("eligibility_reason"),
        F.lit(None).cast("date").alias("forbearance_date"), F.lit(None).cast("string").alias("forbearance_flag"),
        "forborne_exposure", F.lit(load_time).cast("timestamp").alias("etl_updated"))


def _other_months(register: DataFrame, cut_off) -> DataFrame:
    return register.where(F.col("pool_cut_off_date") != F.lit(as_date(cut_off)))


def _content(rows: DataFrame) -> tuple:
    """Row count and order-free checksum."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def update_register(register: DataFrame, candidates: DataFrame, cut_off, path: str) -> DataFrame:
    """Store the register at the new ``path`` with the cut-off's rows replaced by
    ``candidates``, and check that every other cut-off reads back as it was."""
    others = _other_months(register, cut_off)
    stored = replace_table(others.unionByName(candidates.select(*register.columns)), path)
    if _content(_other_months(stored, cut_off)) != _content(others):
        raise RuntimeError(f"rows of other cut-offs than {cut_off} changed in {path}")
    return stored


def forbearance_register_update_job(spark: SparkSession, data_dir: str, cut_off=None, load_time=None,
                                    path: str | None = None) -> DataFrame:
    """The register with one cut-off's candidates renewed (default: the latest
    delivery, marked with the load time of the loan files)."""
    t = Tables(spark, data_dir)
    d = cut_off or tapes.latest_book_b_cut_off(t.esma_loans_raw)
    loaded = load_time or latest_value(t.esma_loans_raw, "etl_updated")
    return update_register(t.forbearance_register, book_b_candidates(t.esma_loans_raw, d, loaded), d,
                           path or new_work_dir(spark, "forbearance_register"))


# The register after all entries: per field the last value that an entry filled in.
AMENDED_REGISTER_SQL = f"""
WITH last AS (
  SELECT {", ".join(KEY)}, {", ".join(f"last({c} ORDER BY amendment_id) FILTER ({c} IS NOT NULL) AS {c}" for c in AMENDABLE)},
         last(entered_at ORDER BY amendment_id) AS entered_at
  FROM forbearance_amendments GROUP BY ALL)
SELECT {", ".join(KEY)}, {", ".join(f"coalesce(l.{c}, r.{c}) AS {c}" for c in AMENDABLE)},
       coalesce(l.entered_at, r.etl_updated) AS etl_updated
FROM forbearance_register r FULL JOIN last l USING ({", ".join(KEY)})
"""
