"""Reports that combine the arrears state with exposure features, and the quarterly pack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.plans import arrears, exposure, feeds, ifrs9, tapes
from hypotheca.plans.params import as_date, month_end
from hypotheca.plans.sqltext import BOOK_A_TAPE_SQL, with_ctes
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import Tables


def arrears_stats(history: DataFrame, features: DataFrame, cut_off) -> DataFrame:
    """Customers, principal and arrears per arrears label, per segment and in
    total, in one grouping-sets pass."""
    h = history.where(F.col("pool_cut_off_date") == F.lit(as_date(cut_off))).select(
        "loan_identifier", "borrower_identifier", "months_in_arrears", "arrears_balance_loan_level")
    j = h.join(features.select("loan_identifier", "segment", "net_balance"), "loan_identifier", "inner")
    g = j.groupingSets([["segment", "months_in_arrears"], ["months_in_arrears"]], "segment", "months_in_arrears") \
        .agg(F.count_distinct("borrower_identifier").alias("customers"), F.sum("net_balance").alias("principal"),
             F.sum("arrears_balance_loan_level").alias("arrears"), F.grouping("segment").alias("_total"))
    return g.select(F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("segment")).alias("segment"),
                    "months_in_arrears", "customers", "principal", "arrears")


def energy_cohort_outcomes(tape: DataFrame, history: DataFrame, base) -> DataFrame:
    """Per energy label, cohort parts at the base date and how many later fell
    due (in arrears) or into default."""
    d = as_date(base)
    cohort = exposure.energy_label_from_property(tape, d)
    later = (history.where(F.col("pool_cut_off_date") > F.lit(d)).groupBy("loan_identifier")
             .agg(F.max(F.col("months_in_arrears") == "default").alias("_default")))
    j = cohort.join(later, "loan_identifier", "left")
    worst = F.when(F.col("_default"), F.lit("default")).when(F.col("_default").isNotNull(), F.lit("due"))
    return (j.withColumn("_worst", worst).groupBy("energy_label").agg(
        F.count_distinct("loan_identifier").alias("cohort_parts"),
        F.count_distinct(F.when(F.col("_worst") == "due", F.col("loan_identifier"))).alias("due_parts"),
        F.count_distinct(F.when(F.col("_worst") == "default", F.col("loan_identifier"))).alias("default_parts")))


def arrears_stats_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape = tapes.book_a_tape(Tables(spark, data_dir).ecb_tape_raw, exposure.FEATURE_INPUTS)
    d = cut_off or tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    return arrears_stats(arrears.arrears_history(tape), exposure.exposure_features(tape, d), d)


def energy_cohort_outcomes_job(spark: SparkSession, data_dir: str, base=None) -> DataFrame:
    """Outcomes of the cohort six months before the latest cut-off (or a given base)."""
    raw = Tables(spark, data_dir).ecb_tape_raw
    d = as_date(base) if base else month_end(tapes.latest_raw_cut_off(raw), -6)
    # The arrears states read the tape more than once, but only its few columns on exposures.
    exposures = materialize(tapes.book_a_tape(raw, tapes.EXPOSURE_TAPE_COLUMNS), "book_a_exposures")
    return energy_cohort_outcomes(tapes.book_a_tape(raw, exposure.ENERGY_LABEL_INPUTS), arrears.arrears_history(exposures), d)


def arrears_risk(states: DataFrame, parts: DataFrame, cut_off) -> DataFrame:
    """Balance-weighted PD and LGD per arrears label, per segment and in total. ``parts`` is the risk table."""
    at = F.col("pool_cut_off_date") == F.lit(as_date(cut_off))
    j = states.where(at).select("loan_identifier", "months_in_arrears").join(
        parts.where(at).select("loan_identifier", "segment", "net_balance", "scale_pd", "lgd"), "loan_identifier")
    balance = F.col("net_balance")
    g = j.groupingSets([["segment", "months_in_arrears"], ["months_in_arrears"]], "segment", "months_in_arrears").agg(
        F.grouping("segment").alias("_total"),
        *[F.round(F.try_divide(F.sum(balance * F.col(c)), F.sum(balance)), 2).alias(f"weighted_{name}")
          for c, name in (("scale_pd", "pd"), ("lgd", "lgd"))])
    return g.withColumn("segment", F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("segment"))).drop("_total")


def quarterly_report_pack(t: Tables, cut_off) -> DataFrame:
    """The quarterly pack of both books as one table of (report, book, cut-off, row JSON):
    key risk indicators, exposure by risk class, volume of the last four quarters,
    loan-to-income, ECL by stage and reason, and arrears with their PD and LGD."""
    d = as_date(cut_off)
    quarters = [month_end(d, -3 * k) for k in range(4)]
    books = feeds.load_books(t)
    models = {name: feeds.model_history(t, book, d) for name, book in books.items()}
    both = models["A"].unionByName(models["B"])
    ecl = materialize(feeds.ecl_of(t, both).where(F.col("cut_off") == F.lit(d)), "ecl_at_cut_off")
    indicators = feeds.kri_report(feeds.regulatory_feed(feeds.finance_feed(ecl, month_end(d, 1), t.pool_entities)), both)
    reports = []
    for name, book in books.items():
        bridge = book.rules.bridge_months
        features = exposure.exposure_features(book.tape, d, bridge)
        of_book = F.col("book") == name
        reports += [(report, name, df) for report, df in {
            "key_risk_indicators": indicators.where(of_book).drop("book"),
            "exposure_by_risk_class": exposure.exposure_by_risk_class(book.tape, d, bridge),
            "volume_development": exposure.volume_development(book.tape, quarters, bridge),
            "loan_to_income": exposure.loan_to_income(features),
            "ecl_by_stage": ifrs9.ecl_by_stage(ecl.where(of_book)),
            "arrears_stats": arrears_stats(book.arrears, features, d),
            "arrears_risk": arrears_risk(book.arrears, models[name], d)}.items()]
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(report).alias("report"), F.lit(name).alias("book"), F.lit(d).alias("cut_off"),
                  F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")) for report, name, df in reports])


def quarterly_report_pack_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return quarterly_report_pack(t, cut_off or tapes.latest_raw_cut_off(t.ecb_tape_raw))


# ---------------------------------------------------------------- reference SQL

_ACTIVE_ALL = """
SELECT *, current_balance - coalesce(retained_amount, 0) AS net_balance,
       CASE WHEN type_of_guarantee_provider = 7 THEN 'NHG' ELSE 'Non-NHG' END AS segment
FROM tape WHERE account_status IS NOT NULL AND account_status <> 4 AND current_balance <> 0
"""

# Arrears statistics by label, per segment and in total, at the latest cut-off.
ARREARS_STATS_SQL = with_ctes("""
SELECT segment, months_in_arrears, count(DISTINCT borrower_identifier) AS customers, sum(net_balance) AS principal,
       sum(arrears_balance_loan_level) AS arrears FROM j GROUP BY segment, months_in_arrears
UNION ALL
SELECT 'total', months_in_arrears, count(DISTINCT borrower_identifier), sum(net_balance),
       sum(arrears_balance_loan_level) FROM j GROUP BY months_in_arrears
""", tape=BOOK_A_TAPE_SQL, act=_ACTIVE_ALL, h=arrears.ARREARS_HISTORY_SQL, j="""
SELECT h.*, a.segment, a.net_balance FROM h JOIN act a
  ON a.loan_identifier = h.loan_identifier AND a.pool_cut_off_date = h.pool_cut_off_date
WHERE h.pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)""")

# Outcomes by energy label of the cohort six months before the latest cut-off.
ENERGY_COHORT_OUTCOMES_SQL = with_ctes(f"""
SELECT energy_label, count(DISTINCT loan_identifier) AS cohort_parts,
       count(DISTINCT CASE WHEN worst = 'due' THEN loan_identifier END) AS due_parts,
       count(DISTINCT CASE WHEN worst = 'default' THEN loan_identifier END) AS default_parts
FROM (SELECT c.loan_identifier, c.energy_label,
             CASE WHEN l.any_default THEN 'default' WHEN l.any_default IS NOT NULL THEN 'due' END AS worst
      FROM cohort c LEFT JOIN later l USING (loan_identifier))
GROUP BY energy_label
""", tape=BOOK_A_TAPE_SQL, act=_ACTIVE_ALL, h=arrears.ARREARS_HISTORY_SQL,
    base="SELECT last_day(max(pool_cut_off_date) - INTERVAL 6 MONTH) AS d FROM tape",
    cohort=f"""
SELECT loan_identifier, (CASE cls {exposure._LABEL_LISTS} END)[era + 1] AS energy_label FROM (
  SELECT loan_identifier,
    CASE WHEN property_type IN (1, 3, 5, 6, 7) THEN 'house' WHEN property_type = 2 THEN 'apartment'
         WHEN property_type = 4 THEN 'terraced' ELSE 'other' END AS cls, {exposure._ERA} AS era
  FROM act WHERE pool_cut_off_date = (SELECT d FROM base))""",
    later="""
SELECT loan_identifier, bool_or(months_in_arrears = 'default') AS any_default FROM h
WHERE pool_cut_off_date > (SELECT d FROM base) GROUP BY loan_identifier""")
