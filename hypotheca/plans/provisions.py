"""Provisions of book B over time: history, movement by stage, macro sensitivity, and the check of its ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions import codes
from hypotheca.functions.banding import recode
from hypotheca.functions.parsing import esma_number
from hypotheca.plans import ifrs9, macro, risk, tapes
from hypotheca.plans.params import as_date, latest_value, month_end
from hypotheca.plans.sqltext import round_sql
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import replace_partitions
from hypotheca.sources.tables import Tables


def movement_by_stage(ecl: DataFrame, start, end) -> DataFrame:
    """Provision roll-forward between two cut-offs per pair of stages; stage 0
    stands for a part that is not on the books at that date."""
    dates = {"opening": F.col("cut_off") == F.lit(as_date(start)), "closing": F.col("cut_off") == F.lit(as_date(end))}
    measures = {f"{name}_{m}": F.coalesce(F.max(F.when(at, F.col(m))), F.lit(0))
                for name, at in dates.items() for m in ("stage", "ead", "ecl")}
    parts = (ecl.where(dates["opening"] | dates["closing"]).groupBy("loan_identifier")
             .agg(*[c.alias(name) for name, c in measures.items()]))
    old, new = F.col("opening_stage"), F.col("closing_stage")
    transfer = (F.when(old == 0, "new").when(new == 0, "left").when(new > old, "worse").when(new < old, "cured")
                .otherwise("unchanged"))
    change = F.col("closing_ecl") - F.col("opening_ecl")
    return parts.groupBy(old.cast("int").alias("from_stage"), new.cast("int").alias("to_stage"),
                         transfer.alias("transfer")).agg(
        F.count(F.lit(1)).alias("parts"),
        *[F.sum(c).alias(c) for c in ("opening_ead", "closing_ead", "opening_ecl", "closing_ecl")],
        F.sum(F.greatest(F.lit(0.0), change)).alias("addition"), F.sum(F.greatest(F.lit(0.0), -change)).alias("release"))


def sensitivity(staged: DataFrame, valuations: DataFrame, scalars: DataFrame, parameters: DataFrame) -> DataFrame:
    """Recovery and ECL per stage under each macro scenario, and weighted.

    ``valuations`` has a part's ``valuation``; ``scalars`` and ``parameters`` are one
    row each: the month's house-price scalars and the book's portfolio parameters."""
    parts = staged.withColumn("ead", ifrs9.exposure_at_default()).join(valuations, "loan_identifier", "left")
    borrowers = parts.groupBy("borrower_identifier").agg(
        F.sum("ead").alias("_ead"), F.sum(F.coalesce("valuation", F.lit(0.0))).alias("_valuation"))
    scenarios = parameters.join(scalars, how="left").select(
        "cure_rate", "sale_discount", "variable_cost", F.explode(F.array(*[
            F.struct(F.lit(name).alias("scenario"), F.col(f"hpi_scalar_{s}").alias("scalar"), F.col(f"w_{s}").alias("weight"))
            for name, s in (("down", "down"), ("neutral", "neu"), ("up", "up"))])).alias("s")).select("*", "s.*")
    x = parts.join(borrowers, "borrower_identifier").crossJoin(F.broadcast(scenarios))  # three scenarios
    ead = F.col("ead")
    x = x.withColumn("recovery", F.coalesce(
        F.col("scalar") * F.try_divide(ead, F.col("_ead")) * F.col("_valuation")
        * (1 - F.col("sale_discount") - F.col("variable_cost")), F.lit(0.0)))
    shortfall = F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("recovery"), ead))
    x = x.withColumn("lgd", F.when(ead <= 0, F.lit(risk.LGD_FLOOR)).otherwise(
        F.greatest(F.lit(risk.LGD_FLOOR), 100 * (1 - F.col("cure_rate")) * shortfall)))
    x = x.withColumn("ecl", ifrs9.ecl_column(F.col("lgd") / 100))
    sums = x.groupBy("scenario", "weight", "stage").agg(
        F.count(F.lit(1)).alias("parts"), *[F.sum(c).alias(c) for c in ("ead", "recovery", "ecl")])
    counted = F.explode(F.array(F.struct("scenario", F.lit(1.0).alias("w")),
                                F.struct(F.lit("weighted").alias("scenario"), F.col("weight").alias("w")))).alias("r")
    return sums.select("stage", "parts", "ead", "recovery", "ecl", counted).groupBy(
        F.col("r.scenario").alias("scenario"), "stage").agg(
        F.max("parts").alias("parts"), *[F.sum(F.col("r.w") * F.col(c)).alias(c) for c in ("ead", "recovery", "ecl")])


def rating_backtest(esma_loans: DataFrame, base) -> DataFrame:
    """Per rating class at the base date, the defaults that its PD predicts and
    those seen in the twelve months after. A later cure does not undo a default."""
    d = as_date(base)
    at_base = F.col("cut_off") == F.lit(d)
    records = ifrs9.staging_records(esma_loans).where(F.col("cut_off").between(F.lit(d), F.lit(month_end(d, 12))))
    status = recode(F.col("account_status"), codes.ACCOUNT_STATUS)
    rated = ifrs9.rating_class(F.col("pd"), F.col("account_status") == "DFLT")
    parts = records.groupBy("loan_identifier").agg(
        F.max(at_base & ~F.coalesce(status.isin(3, 4), F.lit(False))).alias("_in_cohort"),
        F.max(F.when(at_base, rated)).alias("rating_class"),
        F.max(F.coalesce(~at_base & (status == 3), F.lit(False))).alias("_defaulted")).where("_in_cohort")
    return parts.groupBy("rating_class").agg(
        F.count(F.lit(1)).alias("parts"), (F.sum(ifrs9.scale_pd(F.col("rating_class"))) / 100).alias("expected_defaults"),
        F.count_if("_defaulted").alias("defaults"),
        (100 * F.count_if("_defaulted") / F.count(F.lit(1))).alias("observed_rate"))


def provision_history(records: DataFrame, forbearance: DataFrame, insurance: DataFrame, switch) -> DataFrame:
    """Stage and ECL of every part and cut-off: under the original rules up to and
    including the switch date, under the later rules after it."""
    original = F.col("cut_off") <= F.lit(as_date(switch))
    fields = ["cut_off", "loan_identifier", "borrower_identifier", "rule_set", "stage", "reason", "pd", "years", "rate",
              "payment_type", "current_balance", "deposit_amount"]
    old = ifrs9.ifrs9_stage(records).where(original).withColumns(
        {"rule_set": F.lit("original"), "reason": F.lit(None).cast("string"), "pd": F.col("p")})
    new = (ifrs9.ifrs9_stage_with_reason(records, forbearance, insurance).where(~original)
           .withColumn("rule_set", F.lit("later")))
    staged = old.select(*fields).unionByName(new.select(*fields)).withColumn("ead", ifrs9.exposure_at_default())
    return staged.withColumn("ecl", ifrs9.ecl_column(F.lit(ifrs9.weighted_standin_lgd() / 100))).select(
        "cut_off", "loan_identifier", "borrower_identifier", "rule_set", "stage", "reason", "pd", "ead", "ecl")


# ---------------------------------------------------------------- jobs

def provision_movement_by_stage_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Movement over the last quarter (or between the given cut-offs)."""
    e = as_date(end) or tapes.latest_book_b_cut_off(Tables(spark, data_dir).esma_loans_raw)
    a = as_date(start) or month_end(e, -3)
    staged = ifrs9.staged_with_reason(spark, data_dir).where(F.col("cut_off").isin(a, e))
    return movement_by_stage(ifrs9.ecl_per_part(staged), a, e)


def provision_sensitivity_report_job(spark: SparkSession, data_dir: str, cut_off=None, vintage=None) -> DataFrame:
    """Sensitivity at a cut-off under a macro vintage (default: the latest of each)."""
    t = Tables(spark, data_dir)
    d = as_date(cut_off) or tapes.latest_book_b_cut_off(t.esma_loans_raw)
    features = macro.macro_features(t.macro_series, vintage or latest_value(t.macro_series, "scenario_date"))
    scalars = macro.macro_factors(features, t.model_parameters, "B").where(
        F.col("reference_date") == F.lit(month_end(d, -1)))
    valuations = (tapes.esma_tape_assembly(t.esma_loans_raw, t.esma_collateral_raw).where(F.col("cut_off") == F.lit(d))
                  .groupBy("loan_identifier").agg(F.max(esma_number("current_valuation_amount")).alias("valuation")))
    staged = ifrs9.staged_with_reason(spark, data_dir).where(F.col("cut_off") == F.lit(d))
    return sensitivity(staged, valuations, scalars, risk.portfolio_parameters(t.model_parameters, "B"))


def rating_backtest_job(spark: SparkSession, data_dir: str, base=None) -> DataFrame:
    """Backtest from a base cut-off (default: a year before the latest delivery, or
    the first delivery where the history is shorter)."""
    loans = Tables(spark, data_dir).esma_loans_raw
    return rating_backtest(loans, base or max(tapes.first_book_b_cut_off(loans),
                                              month_end(tapes.latest_book_b_cut_off(loans), -12)))


def provision_history_build_job(spark: SparkSession, data_dir: str, switch=None, cut_offs=None,
                                path: str | None = None) -> DataFrame:
    """Store the history per cut-off at ``path`` (default: a new table). With
    ``cut_offs`` only those months are written. The rules change by default six
    months before the latest delivery."""
    t = Tables(spark, data_dir)
    s = switch or month_end(tapes.latest_book_b_cut_off(t.esma_loans_raw), -6)
    history = provision_history(ifrs9.staging_records(t.esma_loans_raw), t.forbearance_register,
                                ifrs9.insurance_register(t.insurance_sheets), s)
    if cut_offs is not None:
        history = history.where(F.col("cut_off").isin([as_date(x) for x in cut_offs]))
    return replace_partitions(history, path or new_work_dir(spark, "provision_history"), "cut_off")


# ---------------------------------------------------------------- reference SQL

# Provision roll-forward over the last quarter per pair of stages.
PROVISION_MOVEMENT_BY_STAGE_SQL = ifrs9._QUARTER + """
, moved AS (
  SELECT coalesce(o.stage, 0) AS from_stage, coalesce(c.stage, 0) AS to_stage, coalesce(o.ead, 0) AS o_ead,
         coalesce(c.ead, 0) AS c_ead, coalesce(o.ecl, 0) AS s, coalesce(c.ecl, 0) AS e
  FROM (SELECT * FROM rng WHERE cut_off = (SELECT a FROM bounds)) o
  FULL JOIN (SELECT * FROM rng WHERE cut_off = (SELECT z FROM bounds)) c USING (loan_identifier))
SELECT from_stage, to_stage,
  CASE WHEN from_stage = 0 THEN 'new' WHEN to_stage = 0 THEN 'left' WHEN to_stage > from_stage THEN 'worse'
       WHEN to_stage < from_stage THEN 'cured' ELSE 'unchanged' END AS transfer,
  count(*) AS parts, sum(o_ead) AS opening_ead, sum(c_ead) AS closing_ead, sum(s) AS opening_ecl, sum(e) AS closing_ecl,
  sum(greatest(0, e - s)) AS addition, sum(greatest(0, s - e)) AS release
FROM moved GROUP BY from_stage, to_stage
"""

# Predicted and observed defaults per rating class, over the delivered history up to twelve months.
RATING_BACKTEST_SQL = f"""
WITH t AS ({ifrs9._TERMS_SQL}),
base AS (SELECT greatest(min(cut_off), last_day(max(cut_off) - INTERVAL 12 MONTH)) AS d FROM t),
later AS (SELECT DISTINCT loan_identifier FROM t, base
          WHERE cut_off > d AND cut_off <= last_day(d + INTERVAL 12 MONTH)
            AND account_status IN ('DFLT', 'NDFT', 'DTCR', 'DADB')),
cohort AS (SELECT t.*, l.loan_identifier IS NOT NULL AS bad FROM t JOIN base ON cut_off = d LEFT JOIN later l USING (loan_identifier)
           WHERE coalesce(account_status, '') NOT IN ('DFLT', 'NDFT', 'DTCR', 'DADB', 'RDMD'))
SELECT rating_class, count(*) AS parts, sum(p) / 100 AS expected_defaults, count(*) FILTER (bad) AS defaults,
       100.0 * count(*) FILTER (bad) / count(*) AS observed_rate
FROM cohort GROUP BY rating_class
"""

# Stage and ECL of every part and cut-off; the rules change six months before the latest delivery.
PROVISION_HISTORY_SQL = f"""
WITH t AS ({ifrs9._TERMS_SQL}), s AS (SELECT last_day(max(cut_off) - INTERVAL 6 MONTH) AS s FROM t),
parts AS (SELECT *, CASE WHEN p = 100 THEN 3 WHEN mpd >= 2 AND p < 100 AND arrears > 0 THEN 2
                         WHEN {ifrs9._ltpd_sql('p')} > 3 * ({ifrs9._ltpd_sql('p0')}) THEN 2
                         WHEN rating_class IN (15, 16, 17) THEN 2 ELSE 1 END AS part_stage
          FROM t, s WHERE cut_off <= s),
staged AS (
  SELECT cut_off, loan_identifier, borrower_identifier, 'original' AS rule_set,
         max(part_stage) OVER (PARTITION BY cut_off, borrower_identifier) AS stage, NULL AS reason, p AS stage_pd, years, rate,
         payment_type, current_balance - coalesce(deposit_amount, 0) AS ead FROM parts
  UNION ALL
  SELECT cut_off, loan_identifier, borrower_identifier, 'later', stage, reason, stage_pd, years, rate, payment_type, ead
  FROM ({ifrs9._STAGED_SQL}), s WHERE cut_off > s),
lifetime AS (
  SELECT cut_off, loan_identifier, sum((pow(1 - stage_pd / 100, k) - pow(1 - stage_pd / 100, k + 1)) * {ifrs9._LGD_SQL}
                                       * CAST({ifrs9._E_K} AS DOUBLE) * pow(1 + rate / 100, -k)) AS loss
  FROM staged, (SELECT CAST(range AS DOUBLE) AS k FROM range(0, 37)) WHERE stage = 2 GROUP BY ALL)
SELECT cut_off, loan_identifier, borrower_identifier, rule_set, stage, reason, stage_pd AS pd, ead,
  {round_sql(f"CASE stage WHEN 1 THEN stage_pd / 100 * {ifrs9._LGD_SQL} * ead WHEN 2 THEN loss ELSE {ifrs9._LGD_SQL} * ead END", 2)} AS ecl
FROM staged LEFT JOIN lifetime USING (cut_off, loan_identifier)
"""
